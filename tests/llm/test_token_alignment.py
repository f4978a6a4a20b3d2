"""Token alignment against a plain comparison of byte ranges."""

import hashlib
import os
from collections import Counter, defaultdict

import pytest

from ledgerline.llm import token_alignment
from ledgerline.llm.staging import staged


def byte_table():
    """The characters that stand for bytes in the byte-level vocabulary: printable ones for themselves."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(rest)}


def brute_force(rows):
    import sentencepiece
    from tokenizers import Tokenizer

    folder, table = os.environ["TOKENIZER_DIR"], byte_table()
    one = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    one.encode_special_tokens = True
    other = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    links, groups, sizes = {}, {}, {}
    for key, text in rows:
        a = one.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = other.encode(text or "")
        bytes_a = [bytes(table[c] for c in one.id_to_token(i)) for i in a]
        bytes_b = [bytes([int(other.id_to_piece(i)[3:5], 16)]) if other.is_byte(i)
                   else other.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or {b"".join(bytes_a), b"".join(bytes_b)} != {b" " + text.encode()}:
            a, b, bytes_a, bytes_b = [], [], [], []
        ranges = []
        for pieces in (bytes_a, bytes_b):
            ends = [sum(map(len, pieces[:n + 1])) for n in range(len(pieces))]
            ranges.append([(end - len(p), end) for end, p in zip(ends, pieces)])
        links[key] = [(i, j) for i, (x, y) in zip(a, ranges[0]) for j, (v, w) in zip(b, ranges[1]) if x < w and v < y]
        cuts = sorted({y for _, y in ranges[0]} & {w for _, w in ranges[1]})
        inside = lambda ids, own, x, y: ",".join(str(i) for i, (_, end) in zip(ids, own) if x < end <= y)
        groups[key] = ";".join(f"{inside(a, ranges[0], x, y)}|{inside(b, ranges[1], x, y)}" for x, y in zip([0, *cuts], cuts))
        sizes[key] = (len(a), len(b), len(cuts))
    count = Counter(pair for found in links.values() for pair in set(found))
    best = defaultdict(int)
    for (i, _), n in count.items():
        best[i] = max(best[i], n)
    return {(key, *sizes[key], len(found), sum(count[p] == best[p[0]] for p in found), sum(count[p] for p in found),
             groups[key]) for key, found in links.items()}


@pytest.mark.parametrize("portion", [40, 4 << 20])
def test_alignment_matches_brute_force(spark, sf0001, portion):
    texts = [r[0] for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("text").where("length(text) < 900").collect()]
    texts += [None, "", " ", "  two  spaces \n\n\ttab", "▁ sign", "Ångström ① ﬁ \U0001f600", "<|endoftext|> <s> </s> <unk>",
              "a", "same text", "same text", "é", "\x00", "1234567 " * 20]
    rows = list(enumerate(texts))
    folder = os.environ["TOKENIZER_DIR"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, portion int").repartition(3)
    pieces = os.path.join(folder, "piece_bpe_32k.model")
    aligned = staged(token_alignment.align_tokens(docs, os.path.join(folder, "byte_bpe_50k.tiktoken"), pieces,
                                                  portion_bytes=portion), "aligned")
    found = token_alignment.count_links(aligned, 32000).collect()
    names = ("id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")
    assert len(found) == len(rows) and {tuple(r[n] for n in names) for r in found} == brute_force(rows)


def test_digests_and_an_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([(1, "hello there"), (2, None)], "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/some/documents.parquet")
    docs.where("doc_id > 5").write.parquet(f"{tmp_path}/none/documents.parquet")
    found = {r["doc_id"]: r["groups_sha256"] for r in token_alignment.document_alignment(spark, f"{tmp_path}/some").collect()}
    (text,) = [r[-1] for r in brute_force([(1, "hello there")])]
    assert found == {1: hashlib.sha256(text.encode()).hexdigest(), 2: ""}
    assert token_alignment.document_alignment(spark, f"{tmp_path}/none").count() == 0
