"""Token alignment against a version that walks whole texts, on made-up and odd texts."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from marquee.llm.alignment import TOTALS, align_tokens
from marquee.llm.perfect_hash import PerfectHash

SCHEMA = "doc_id long, text string, pair long, n_a string"

TEXTS = [
    None, "", " ", "\n", "  two  blanks   here ", "plain words only", "plain words only", "tab\tand\nline\r\n ends\n\n  x",
    "it's don't we'll", "numbers 12345 and 3.14", "Straße über naïve ñandú", "日本語 の テキスト", "emoji 🙂🙂 ok", "nul \x00 byte",
    "a no-break 　 wide   line", "marks <s> </s> <unk> <|endoftext|> <0x41>", "altered ▁ text", "x" * 3000,
    "word " * 2000, "ends with blank ", " starts with blank", "a  b", "é́ combined", "{\n    code();\n        more();\n}",
]


@pytest.fixture(scope="module")
def brute():
    """Every text's figures, from the tokens of whole texts."""
    folder = os.environ["TOKENIZER_DIR"]
    a_model = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    # The printable stand-ins of the byte-level vocabulary.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in plain)}

    def tokens(text: str) -> tuple[list, list]:
        a = a_model.encode(" " + text, add_special_tokens=False)
        b = b_model.encode(text)
        a = [(i, bytes(byte_of[c] for c in t)) for i, t in zip(a.ids, a.tokens, strict=True)]
        b = [(i, bytes([int(b_model.id_to_piece(i)[3:5], 16)]) if b_model.is_byte(i)
              else b_model.id_to_piece(i).replace("▁", " ").encode()) for i in b]
        whole = (" " + text).encode()
        return (a, b) if b"".join(t for _, t in a) == whole == b"".join(t for _, t in b) else ([], [])

    def figures(texts: list[str | None]) -> Counter:
        per_text, held = [], Counter()
        for text in texts:
            a, b = tokens(text) if text else ([], [])
            spans = []
            for side in (a, b):
                at, own = 0, []
                for i, raw in side:
                    own.append((i, at, at + len(raw)))
                    at += len(raw)
                spans.append(own)
            links, start = [], 0
            for i, low, high in spans[0]:
                while start < len(spans[1]) and spans[1][start][2] <= low:
                    start += 1
                k = start
                while k < len(spans[1]) and spans[1][k][1] < high:
                    links.append((i, spans[1][k][0]))
                    k += 1
            ends = sorted({x[2] for x in spans[0]} & {x[2] for x in spans[1]})
            groups = [";".join("|".join(",".join(str(i) for i, low, high in side if after <= low and high <= end)
                                        for side in spans) for after, end in zip([0, *ends], ends, strict=False))] \
                if len(ends) < 500 else []
            per_text.append((len(a), len(b), len(ends), links, groups))
            held.update(set(links))
        best = Counter()
        for (i, _), n in held.items():
            best[i] = max(best[i], n)
        return [(n_a, n_b, n_groups, len(links), sum(held[x] == best[x[0]] for x in links), sum(held[x] for x in links),
                 hashlib.sha256(groups[0].encode()).hexdigest() if groups and n_a else "" if not n_a else None)
                for n_a, n_b, n_groups, links, groups in per_text]
    return figures


def check(found: list, expected: list[tuple]) -> None:
    for row in found:
        *totals, digest = expected[row.doc_id % len(expected)]
        assert [row[name] for name in TOTALS] == totals, row
        assert digest is None or row.groups_sha256 == digest


def test_equals_whole_text_version(spark, brute):
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(TEXTS)], SCHEMA).repartition(3)
    found = align_tokens(docs).collect()
    assert len(found) == len(TEXTS)
    check(found, brute(TEXTS))


def test_parts_and_repeats_add_up(spark, brute):
    """Many small shards looked up in several passes give the same sums; repeated rows stay rows."""
    rows = [(i, t, 0, "x") for i, t in enumerate(TEXTS)] * 2
    found = align_tokens(spark.createDataFrame(rows, SCHEMA), shard_pairs=50, lookup_shards=3).collect()
    assert Counter(r.doc_id for r in found) == Counter(r[0] for r in rows)
    check(found, brute(TEXTS * 2)[:len(TEXTS)])


def test_given_documents(spark, odd, brute):
    docs = spark.read.parquet(f"{odd}/documents.parquet").where("length(text) < 3000 or text is null")
    texts = {r.doc_id: r.text for r in docs.collect()}
    expected = dict(zip(texts, brute(list(texts.values())), strict=True))
    for row in align_tokens(docs).collect():
        assert tuple(row[name] for name in TOTALS) == expected[row.doc_id][:-1]


def test_empty_table(spark):
    assert align_tokens(spark.createDataFrame([], SCHEMA)).collect() == []


def test_perfect_hash_is_minimal():
    keys = np.unique(np.random.default_rng(3).integers(-2**62, 2**62, 50_000))
    perfect = PerfectHash.build(keys)
    assert sorted(perfect.index(keys).tolist()) == list(range(len(keys)))
    assert sorted(PerfectHash(*perfect.content()).index(keys[::-1]).tolist()) == list(range(len(keys)))
    assert len(perfect.content()[1]) * 8 < 5 * len(keys)
    assert not len(PerfectHash.build(keys[:0]).index(keys[:0]))
