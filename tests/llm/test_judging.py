import random
import re
from collections import Counter
from itertools import combinations

import pytest

from meterflow.llm.fingerprints import learn_lexicon, likeness, text_fingerprints
from meterflow.llm.jobs import URL_RULES
from meterflow.llm.language import UNKNOWN, identify_languages, learn_languages
from meterflow.llm.neighbours import map_with_next
from meterflow.llm.quality import judge_quality, with_text_counts
from meterflow.llm.sharding import assign_shards, minimax_cuts
from meterflow.llm.urls import Rule, judge_urls
from tests.llm.corpus import documents, empty


def _counts(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(found[i : i + 8]) for i in range(len(found) - 7)]
    often = Counter(windows)
    covered = {k for i, w in enumerate(windows) if often[w] > 1 for k in range(i, i + 8)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_text_counts_equal_brute_force(spark):
    odd = ["a # b\n\na # b\r\na # b\n", "x y\n \nx y", "<é> | € ü", "w " * 9, None]
    docs = documents(spark).select("doc_id", "text").unionByName(
        spark.createDataFrame(list(enumerate(odd, 1000)), "doc_id long, text string")
    )
    for r in with_text_counts(docs).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == _counts(r.text)


def test_rules_learn_to_reject_marked_documents(spark):
    rows = [(i, f"plain words of text number {i} and more " + ("### $$$ " * 5 if i % 3 == 0 else "")) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0), 0) for i in range(200)], "doc_id long, quality int, toxic int")
    judged = judge_quality(docs, labels).collect()
    assert all((r.bad_by_rule is not None) == (r.doc_id % 3 == 0) for r in judged)
    assert {r.bad_by_rule for r in judge_quality(docs, labels.limit(0)).collect()} == {None}


def test_languages_of_unseen_texts(spark):
    # invented words from two separate sets of syllables
    text = lambda lang, i: " ".join(("kolo" if lang == "aa" else "winé") + "abc"[(i + k) % 3] for k in range(12))
    rows = [(i, text(lang, i), lang) for i in range(20) for lang in ("aa", "bb")]
    model = learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    new = [(1, text("aa", 7), "aa"), (2, text("bb", 8), "bb"), (3, None, UNKNOWN), (4, "12 !?", UNKNOWN), (5, "", UNKNOWN)]
    found = identify_languages(spark.createDataFrame(new, "doc_id long, text string, lang string"), model).collect()
    assert [r.lang_pred for r in found] == [r.lang for r in found] and all(0 <= r.score <= 1 for r in found)
    nothing = learn_languages(empty(spark))
    assert {r.lang_pred for r in identify_languages(documents(spark), nothing).collect()} == {UNKNOWN}


def test_each_row_meets_the_next_one(spark):
    import pyarrow as pa

    rows = [(i * 3 % 101, f"t{i * 3 % 101}") for i in range(101)]
    pair = lambda ids, a, b: pa.RecordBatch.from_arrays([ids, a, b], ["id", "a", "b"])
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    found = map_with_next(docs, pair, "id long, a string, b string", rows_per_run=7).collect()
    assert {tuple(r) for r in found} == {(i, f"t{i}", f"t{(i - 1) % 101}") for i in range(101)} and len(found) == 101


def test_fingerprints_tell_texts_apart(spark):
    import pyarrow as pa

    texts = [r.text for r in documents(spark).collect()]
    lexicon = learn_lexicon(documents(spark))
    marks = dict(zip(texts, text_fingerprints(pa.array(texts, pa.string()), lexicon)))
    assert text_fingerprints(pa.array(texts, pa.string()), lexicon) == [marks[t] for t in texts]
    assert marks["one"] != marks["two words"] and 0 <= likeness(marks["one"], marks["two words"]) < 1


@pytest.mark.parametrize("shards", [1, 3, 8])
def test_shards_are_gapless_and_keep_copies_together(spark, shards):
    docs = documents(spark)
    found = assign_shards(docs, shards).toPandas()
    assert len(found) == docs.count() and found["shard"].between(0, shards - 1).all()
    assert found.groupby("text_crc32")["shard"].nunique().max() == 1
    for _, own in found.groupby("shard"):
        assert sorted(own["slot"]) == list(range(len(own)))
    assert found.groupby("shard")["size"].sum().max() <= found["size"].sum() / shards + found.groupby("text_crc32")["size"].sum().max()
    assert assign_shards(empty(spark), shards).count() == 0


def test_url_rules_and_odd_urls(spark):
    cases = {
        "http://A.example.ORG/es/1?x": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "https://example.org/en/12#t": ("example.org", "/en/12", "example.org/en/1", "block"),
        "http://b.org/x": ("b.org", "/x", "org/", "allow"),
        "http://x.com/fr/://a": ("x.com", "/fr/://a", "com/fr/", "allow"),
        "http://notorg/es/": ("notorg", "/es/", None, None),
        "no scheme": ("", "", None, None),
        None: ("", "", None, None),
        "://": ("", "", None, None),
    }
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string")
    for r, (url, want) in zip(sorted(judge_urls(pages, URL_RULES).collect()), cases.items()):
        assert (r.host, r.path, r.rule) == want[:3] and r.verdict in ("allow", "block")
        assert want[3] is None or r.verdict == want[3]
    assert judge_urls(pages.limit(0), URL_RULES).count() == 0


def test_the_largest_shard_is_the_smallest_possible(spark):
    rng = random.Random(3)
    groups = sorted((rng.getrandbits(62), rng.choice([1, 5, 9, 60])) for _ in range(14))
    rows = spark.createDataFrame([(key, 1) for key, n in groups for _ in range(n)], "order_key long, size long")
    starts = [0, *minimax_cuts(rows, 4), 1 << 64]
    largest = max(sum(n for key, n in groups if a <= key < b) for a, b in zip(starts, starts[1:]))
    sizes = [n for _, n in groups]
    cuts = ([0, *c, len(sizes)] for c in combinations(range(len(sizes) + 1), 3))
    assert largest == min(max(sum(sizes[a:b]) for a, b in zip(c, c[1:])) for c in cuts)


def test_urls_without_a_rule_follow_similar_ones(spark):
    rows = [(i, f"https://a{i}.{'bad' if i % 2 else 'good'}/p/{i}") for i in range(200)]
    rows += [(1000, "https://new.bad/p/7"), (1001, "https://new.good/p/7"), (1002, None), (1003, "no host")]
    rules = [Rule(f"a{i}.{'bad' if i % 2 else 'good'}", "/", "block" if i % 2 else "allow") for i in range(40)]
    found = {r.page_id: r for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).collect()}
    assert len(found) == len(rows) and all(found[i].verdict == ("block" if i % 2 else "allow") for i in range(200))
    assert (found[1000].verdict, found[1001].verdict) == ("block", "allow")
    assert found[1002].host == found[1003].host == "" and found[1000].rule is None
