"""Corpus operators against brute-force versions on small tables built here.

All texts, names, numbers and keys in this file are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from marquee.llm.components import connected
from marquee.llm.language import UNKNOWN, fit_languages, identify_languages
from marquee.llm.line_frequency import filter_by_lines
from marquee.llm.mixing import mix_sources
from marquee.llm.near_dup import least_agreeing, near_duplicate_groups
from marquee.llm.packing import best_fit_decreasing, least_sequences, pack_documents
from marquee.llm.passages import remove_repeated_passages
from marquee.llm.pseudonyms import KEY_SETTING, Permutation, Pseudonymizer, luhn_digit, pseudonymize, session_key
from marquee.llm.quality import score_quality
from marquee.llm.sketch import band_rows
from marquee.llm.top_k import top_products
from marquee.llm.url_filter import RULES, judge_urls

DOCS = "doc_id long, text string, source string, lang string, n_words long, kept string"


def prose(seed: int, words: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join(f"w{x}" for x in rng.integers(0, 5000, words))


def texts() -> list[tuple[int | None, str | None]]:
    base = prose(1, 200)
    changed = base.split()
    changed[100] = "other"
    shared = prose(2, 60)
    return [
        (1, base), (2, base), (3, " ".join(changed)), (4, prose(3, 300)), (5, None), (6, ""), (7, " \t\n"),
        (8, "one two"), (9, "ONE  two"), (10, prose(4, 90) + " " + shared + " " + prose(5, 40)),
        (11, shared + "\n" + prose(6, 120)), (12, "a b c d e f g h " * 30), (None, prose(7, 50)), (13, "same\nsame\nsame"),
        (13, "same\nsame\nsame"), (14, "x" * 5000), (15, prose(8, 20_000)),
    ]


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with nulls, repeats, a very long text and columns named like results."""
    rows = [(i, t, None if i == 4 else f"s{(i or 0) % 3}", "en", 0, "x") for i, t in texts()]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def counted(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


def test_line_rules_match_brute_force(docs):
    expected = Counter()
    for i, text in texts():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [line for line in (text or "").split("\n") if line.strip(" \t\r\v\f")]
        seen = Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
        again = {k + j for k in range(len(words) - 7) if seen[tuple(words[k:k + 8])] > 1 for j in range(8)}
        failed = len(words) < 20 or 100 * len(again) > 30 * len(words)
        expected[i, len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(again), failed] += 1
    found = filter_by_lines(docs).select("doc_id", "n_words", "word_chars", "n_dup_lines", "n_repeat_words", "base_failed")
    assert counted(found) == expected


def test_common_lines_deplete_documents(spark):
    notice = " ".join(f"notice{k}" for k in range(30))
    rows = [(i, notice + "\n" + prose(i, 25), "a") for i in range(40)] + [(99, prose(99, 60), "a")]
    found = {r.doc_id: r.kept for r in filter_by_lines(spark.createDataFrame(rows, "doc_id long, text string, source string"),
                                                       common_texts=20).collect()}
    assert found[99] and sum(found[i] for i in range(40)) == 1


def test_copies_of_a_page_do_not_shield_common_lines(spark):
    notice = " ".join(f"notice{k}" for k in range(30))
    rows = [(i, notice + "\n" + prose(i, 25), "a") for i in range(40)] + [(100 + i, prose(99, 60), "a") for i in range(500)]
    found = filter_by_lines(spark.createDataFrame(rows, "doc_id long, text string, source string"), common_share=0.1)
    kept = {r.doc_id for r in found.where("kept").collect()}
    assert len(kept) == 501 and len(kept & set(range(40))) == 1


def test_near_duplicates_match_brute_force(docs):
    sets = []
    for i, text in texts():
        words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "").split()
        sets.append((i, {tuple(words[k:k + 5]) for k in range(len(words) - 4)} or ({tuple(words)} if words else set())))
    root = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            x, y = sets[a][1], sets[b][1]
            if x and 100 * len(x & y) >= 85 * len(x | y) and root[a] != root[b]:
                root = [root[b] if r == root[a] else r for r in root]
    groups = defaultdict(list)
    for place, r in enumerate(root):
        groups[r].append(place)
    expected = Counter()
    for members in groups.values():
        least = min((sets[m][0] for m in members if sets[m][0] is not None), default=None)
        for m in members:
            expected[sets[m][0], len(sets[m][1]), least, sets[m][0] == least] += 1
    assert counted(near_duplicate_groups(docs)) == expected


def test_corpus_drops_near_copies_from_four_fifths_on(spark):
    rows = []
    for k in range(40):
        words = prose(1000 + k, 104).split()  # 100 shingles
        # Two changed words give 10 new shingles (90 of 110 in common), three give 15 (85 of 115).
        rows += [(3 * k, " ".join(words))]
        for at, changed in ((1, (30, 60)), (2, (20, 50, 80))):
            rows += [(3 * k + at, " ".join(f"new{at}x{i}" if i in changed else w for i, w in enumerate(words)))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = {r.doc_id for r in corpus_pipeline.deduplicate(spark, docs, "").collect()}
    assert left == {i for i, _ in rows if i % 3 != 1}


def test_corpus_keeps_different_texts_of_one_id(spark):
    near = prose(1, 200).split()
    near[100] = "other"
    rows = [(None, prose(1, 200)), (None, " ".join(near)), (None, prose(2, 200)), (7, prose(3, 200)), (7, prose(4, 200)),
            (7, prose(4, 200)), (8, prose(4, 200)), (9, prose(2, 200))]
    left = corpus_pipeline.deduplicate(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    ids = Counter(r.doc_id for r in left)
    assert ids == {None: 1, 7: 2, 9: 1} and len({r.text for r in left}) == 4


def test_sketches_find_pairs_at_the_least_similarity():
    assert [band_rows(p / 100) for p in (80, 85)] == [5, 6]
    assert [least_agreeing(p) for p in (80, 85)] == [117, 129]


def test_components_of_a_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(20)] + [(100, k) for k in range(101, 130)] + [(5, 5)]
    found = {r.node: r.root for r in connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert all(found[k] == 0 for k in range(21)) and all(found[k] == 100 for k in range(100, 130))


def test_repeated_passages_match_brute_force(docs):
    split = [(i, (t or "").encode().split()) for i, t in texts()]
    seen = Counter(tuple(w[k:k + 35]) for _, w in split for k in range(len(w) - 34))
    expected = Counter()
    for i, w in split:
        gone = {k + j for k in range(len(w) - 34) if seen[tuple(w[k:k + 35])] > 1 for j in range(35)}
        left = b" ".join(x for k, x in enumerate(w) if k not in gone)
        expected[i, len(w), len(gone), hashlib.sha256(left).hexdigest()] += 1
    assert counted(remove_repeated_passages(docs)) == expected


def test_packing_holds_every_token_once(docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    packed = pack_documents(docs).toPandas()
    expected = Counter()
    for i, text in texts():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        pieces, start = -(-len(ids) // 1024), 0
        for piece in range(pieces):
            end = len(ids) - (pieces - piece - 1) * 1024
            expected[i, piece, start, end - start, zlib.crc32(np.array(ids[start:end], "<u4").tobytes())] += 1
            start = end
    found = packed[["doc_id", "piece", "start", "length", "ids_crc32"]].astype(object).where(packed["doc_id"].notna(), None)
    ids = [None if np.isnan(x) else int(x) for x in packed["doc_id"].astype(float)]
    assert Counter(zip(ids, *[packed[c] for c in found.columns[1:]], strict=True)) == expected
    for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
        assert (sequence["offset"] == sequence["length"].cumsum() - sequence["length"]).all()
        assert sequence["length"].sum() <= 1024


def test_sequence_bound_is_never_above_a_packing():
    rng = np.random.default_rng(0)
    for _ in range(20):
        lengths = np.sort(rng.integers(1, 101, rng.integers(1, 300)))[::-1]
        used = len(best_fit_decreasing(lengths, 100)[2])
        assert -(-lengths.sum() // 100) <= least_sequences(lengths, 100) <= used


def test_mix_meets_targets_and_caps(spark):
    rng = np.random.default_rng(1)
    rows = [(i, prose(i, int(rng.integers(1, 60))), "abcd"[min(3, i % 7)]) for i in range(700)] + [(900, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mix_sources(docs).toPandas()
    assert len(mixed) == len(rows) and (mixed["taken"] <= 2 * mixed["size"]).all()
    named = mixed.merge(docs.select("doc_id", "source").toPandas(), on="doc_id")
    for source, part in named.groupby("source"):
        assert abs(part["taken"].sum() - part["target"].iloc[0]) <= 3, source
    again = mix_sources(docs.repartition(5)).toPandas()
    assert Counter(zip(mixed["doc_id"], mixed["taken"])) == Counter(zip(again["doc_id"], again["taken"]))


def test_top_products_match_brute_force(spark):
    rng = np.random.default_rng(2)
    rows = [(i // 2, (rng.normal(size=6) * rng.integers(1, 4)).tolist()) for i in range(300)]
    rows += [(500, None), (550, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (600, [float("nan")] * 6), (650, [0.0] * 6)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(4)
    whole = [(i, np.floor(np.array(v) * 256)) for i, v in rows if v and None not in v and np.isfinite(v).all()]
    expected = Counter()
    for a, (i, query) in enumerate(whole):
        if i % 50 == 0:
            best = sorted((-int(query @ v), j) for b, (j, v) in enumerate(whole) if a != b)[:5]
            expected.update((i, rank + 1, j, -score) for rank, (score, j) in enumerate(best))
    assert counted(top_products(vectors, vectors.where("vec_id % 50 = 0"))) == expected


def test_url_rules(spark):
    urls = {
        "http://a.Example.com/en/1?x": ("block", "example.com/en/"), "https://www.example.com/en/": ("allow", "www.example.com/en/"),
        "http://xexample.com/en/": ("allow", "com/"), "http://a.com": ("allow", None), "http://b.net/es/q": ("block", "net/es/"),
        "http://b.net/esp/": ("allow", None), "no scheme": ("allow", None), None: ("allow", None), "": ("allow", None),
    }
    pages = spark.createDataFrame([(k, u, "x") for k, u in enumerate(urls)], "page_id long, url string, rule string")
    rules = spark.createDataFrame(RULES, "rule_host string, rule_path string, verdict string")
    found = {r.page_id: (r.verdict, r.rule) for r in judge_urls(pages, rules).collect()}
    assert found == dict(enumerate(urls.values()))


def test_url_list_of_many_entries_has_no_false_hit(spark):
    rules = spark.createDataFrame([(f"h{k}.org", "/x/", "block") for k in range(0, 4000, 2)],
                                  "rule_host string, rule_path string, verdict string")
    pages = spark.createDataFrame([(k, f"http://h{k}.org/x/y") for k in range(4000)], "page_id long, url string")
    found = judge_urls(pages, rules).where("verdict = 'block'").collect()
    assert sorted(r.page_id for r in found) == list(range(0, 4000, 2))


def test_permutations_are_one_to_one():
    for size in (2, 10, 97, 1000):
        moved = [Permutation("k").move(x, size, "n") for x in range(size)]
        assert sorted(moved) == list(range(size))


def test_pseudonyms_keep_form_and_links(spark):
    card = "453201511283036" + luhn_digit("453201511283036")
    wrong = card[:-1] + str((int(card[-1]) + 1) % 10)
    rows = [(1, f"pay {card} or jo.7@mail.example.com on 2024-02-29"), (2, f"{card} again, call +1 (555) 010-9999"),
            (3, f"order {wrong}, room 12, 2023-02-30"), (4, None), (5, ""), (6, 'token = "0123456789abcdef0123" from 10.0.0.1')]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in pseudonymize(docs, "secret").collect()}
    fresh = re.search(r"\d{16}", found[1].text)[0]
    assert fresh != card and luhn_digit(fresh[:-1]) == fresh[-1] and fresh in found[2].text
    assert re.fullmatch(r"pay \d{16} or [a-z]{2}\.\d@mail\.example\.com on \d{4}-\d\d-\d\d", found[1].text)
    assert re.search(r"\+1 \(\d{3}\) \d{3}-\d{4}", found[2].text) and "010-9999" not in found[2].text
    assert found[3].text == rows[2][1] and found[3].n_replaced == 0
    assert found[4].text is None and found[5].text == "" and found[6].n_replaced == 2


@pytest.mark.parametrize("text", [
    "card {} 123", "card {} 12/27", "order 12 {}", "order 12 {} 123", "5 2027 {} 99 1", "{} {} 123", "12345-{} 1", "2024-02-29 {}"])
@pytest.mark.parametrize("card", ["4532015112830366", "4532 0151 1283 0366", "3782-822463-10005"])
def test_cards_next_to_other_numbers(text, card):
    names = Pseudonymizer("secret")
    alone = names.replace(card)
    assert alone != card
    assert names.replace(text.format(card, card)).endswith(text.format(alone, alone)[10 * text.startswith("2024"):])


def test_rows_of_small_numbers_are_no_cards():
    rng = np.random.default_rng(5)
    rows = [" ".join(map(str, rng.integers(1, 100, 10))) for _ in range(1000)]
    rows += [" ".join(map(str, rng.integers(1900, 2100, 8))) for _ in range(1000)]
    assert [Pseudonymizer("secret").replace(row) for row in rows] == rows


@pytest.mark.parametrize("forms", [
    ["+15550109999", "+1 555 010 9999", "+1 (555) 010-9999", "+1-555-010-9999"],
    ["+493012345678", "+49 30 1234 5678", "+49 (30) 12345678"],
    ["+351212345678", "+351 21 234 5678", "+351 212 345 678"]])
def test_phones_are_linked_in_every_spelling(forms):
    fresh = [Pseudonymizer("secret").replace(form) for form in forms]
    assert len({re.sub(r"\D", "", f) for f in fresh}) == 1 and not set(fresh) & set(forms)
    assert [re.sub(r"\d", "0", f) for f in fresh] == [re.sub(r"\d", "0", f) for f in forms]


def test_sessions_draw_a_secret_key(spark):
    spark.conf.unset(KEY_SETTING)
    key = session_key(spark)
    assert len(key) == 64 and session_key(spark) == key
    spark.conf.unset(KEY_SETTING)
    assert session_key(spark) != key


def test_languages_on_unseen_words(spark):
    rng = np.random.default_rng(3)
    parts = {"aa": ["ba", "lo", "mi"], "bb": ["krz", "sch", "unt"]}

    def text(lang: str) -> str:
        return " ".join("".join(rng.choice(parts[lang], rng.integers(2, 5))) for _ in range(30))

    known = spark.createDataFrame([(text(lang), lang) for lang in parts for _ in range(40)] + [("x", None), (None, "aa")],
                                  "text string, lang string")
    rows = [(k, text(lang), lang) for k, lang in enumerate(list(parts) * 20)]
    tests = spark.createDataFrame([*rows, (90, None, UNKNOWN), (91, "12 ...", UNKNOWN), (92, "", UNKNOWN)],
                                  "doc_id long, text string, score string")
    found = identify_languages(tests.withColumnRenamed("score", "expected"), fit_languages(known)).collect()
    assert all(r.lang_pred == r.expected and 0 <= r.score <= 1 for r in found)


def test_rare_languages_are_learned_from_large_samples(spark):
    rows = [(prose(k, 5), "common") for k in range(2000)] + [(f"rare{k}", f"rare{k}") for k in range(5)]
    model = fit_languages(spark.createDataFrame(rows, "text string, lang string"), most_texts=50)
    assert model.languages == ["common", *(f"rare{k}" for k in range(5))]


def test_quality_of_held_out_texts(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    scored = score_quality(docs, labels.where("doc_id % 5 != 0")).toPandas().merge(
        labels.where("doc_id % 5 = 0").toPandas(), on="doc_id")
    assert (scored["predicted"] == scored["quality"]).mean() > 0.9


@pytest.mark.parametrize("operator", [filter_by_lines, near_duplicate_groups, remove_repeated_passages, pack_documents,
                                      mix_sources, lambda d: pseudonymize(d, "k")])
def test_empty_tables(spark, operator):
    assert operator(spark.createDataFrame([], DOCS)).count() == 0
