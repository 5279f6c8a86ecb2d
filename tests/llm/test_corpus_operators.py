"""The corpus operators against direct calculations over small rows, and on rows that are odd in every way."""

from __future__ import annotations

import collections
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from logslice.llm.decontaminate import find_contamination
from logslice.llm.language import identify_language, train_languages
from logslice.llm.language_model import score_texts, train_model
from logslice.llm.main_text import extract_main_text
from logslice.llm.mixing import mix_sources, plan_mix
from logslice.llm.near_duplicates import _sharing_rare, near_duplicate_groups
from logslice.llm.quality import judge_quality
from logslice.llm.repeated_passages import repeated_passages
from logslice.llm.token_counts import TokenCounter, read_merges

WORD = re.compile("[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, source string, n_chars long, id long, key string, line int"


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n)]


def table(spark, texts, **columns):
    """Made-up documents; the last three columns have names that the operators use inside."""
    rows = [(i, t, columns.get("lang", "en"), f"s{i % 3}" if i % 5 else None, len(t or ""), 7, "k", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def odd(spark):
    rng = random.Random(1)
    long = " ".join(words(rng, 30_000))
    texts = [None, "", " \n\t ", "a", "éè 你好", "x\n" * 50, "word " * 400, long, long, long + " end", "!!! ??? ...", "one two\r\nthree"]
    docs = table(spark, texts)
    return docs.unionAll(docs.limit(3)).unionAll(spark.createDataFrame([(None, "no key", None, None, None, None, None, None)], DOCS))
PER_ROW = {"quality", "groups", "contamination", "mix plan", "tokens", "language", "language model", "main text"}


def test_near_duplicate_groups_equal_all_pairs(spark):
    rng = random.Random(3)
    bases = [words(rng, 60) for _ in range(4)]
    texts = []
    for i in range(160):
        copy = list(bases[0 if i % 2 else i % 4])
        for _ in range(rng.choice([0, 1, 2, 4, 8])):
            copy[rng.randrange(60)] = words(rng, 1)[0]
        texts.append(" ".join(copy))
    sets = [frozenset(zip(t.split(), t.split()[1:])) for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) and group[i] != group[j]:
                a, b = sorted((group[i], group[j]))
                group = [a if g == b else g for g in group]
    for small_band in (2, 1000):
        got = near_duplicate_groups(table(spark, texts), shingle=2, small_band=small_band).collect()
        assert {r.doc_id: r.component_id for r in got} == dict(enumerate(group))


def test_only_documents_that_share_rare_shingles_are_compared(spark):
    rng = random.Random(5)
    base = words(rng, 100)
    texts = [[w if rng.random() < 0.7 else words(rng, 1)[0] for w in base] for _ in range(40)]
    texts.append([*texts[0][:-1], "end"])
    docs = table(spark, [" ".join(t) for t in texts]).select(F.col("doc_id").alias("id"), "text")
    members = docs.select("id", F.col("id").alias("component"), F.lit(True).alias("apart"))
    pairs = {tuple(r) for r in _sharing_rare(docs, members, 2, 80).collect()}
    assert pairs == {(0, 40), (40, 0)}


def test_documents_near_a_large_group_are_not_compared_with_all_of_it(spark):
    rng = random.Random(6)
    base, footer = words(rng, 100), words(rng, 25)
    # Made-up copies of one text, then texts that end otherwise, one of them only in its last word.
    texts = [[words(rng, 1)[0] if i == k % 75 else w for i, w in enumerate(base)] for k in range(200)]
    texts += [[*base[:80], *footer[:k]] for k in range(20, 25)] + [[*base[:99], "end"]]
    # Both endings are common elsewhere, so what the texts share is rarer.
    texts += [[*words(rng, 60), *base[80:], *footer] for _ in range(250)]
    docs = table(spark, [" ".join(t) for t in texts]).select(F.col("doc_id").alias("id"), "text")
    members = docs.select("id", F.when(F.col("id") < 200, 0).otherwise(F.col("id")).alias("component"), (F.col("id") < 206).alias("apart"))
    sets = [set(zip(t, t[1:])) for t in texts]
    links = {(a, b) for a in range(200, 206) for b in range(a) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])}
    pairs = {(max(r), min(r)) for r in _sharing_rare(docs, members, 2, 80).collect()}
    assert links <= pairs and len(pairs) <= len(links) + 20


def test_contamination_equals_direct_search(spark):
    rng = random.Random(4)
    items = [words(rng, n) for n in (30, 12, 10, 4, 1)] + [[]]
    texts = []
    for i in range(80):
        text, item = words(rng, 40), items[i % 6]
        a = rng.randint(0, max(0, len(item) - 10))
        text[20:20] = item[a : a + rng.randint(8, 20)]
        texts.append(" ".join(text).upper())
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string")
    windows = collections.defaultdict(set)
    for i, item in enumerate(items):
        n = min(10, len(item))
        for k in range(len(item) - n + 1 if n else 0):
            windows[tuple(item[k : k + n])].add(str(i))
    for block_words in (2_000_000, 20):
        for r in find_contamination(table(spark, texts), benchmark, block_words=block_words).collect():
            text, hit, found = r.text.lower().split(), set(), set()
            for n in {len(w) for w in windows}:
                for k in range(len(text) - n + 1):
                    if tuple(text[k : k + n]) in windows:
                        hit.update(range(k, k + n))
                        found |= windows[tuple(text[k : k + n])]
            assert (r.leaks.n_words, r.leaks.n_hit, r.leaks["items"]) == (len(text), len(hit), sorted(found))


def test_mix_meets_every_budget(spark):
    rng = random.Random(5)
    docs = table(spark, [" ".join(words(rng, rng.randint(0, 90))) for _ in range(300)])
    plan = plan_mix(docs).collect()
    taken, target = collections.Counter(), {}
    for r in plan:
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert 0 <= r.taken <= 3 * r.size
    assert all(abs(taken[s] - target[s]) <= 0.5 for s in target)
    assert sum(target.values()) == pytest.approx(sum(r.size for r in plan))
    mixed = collections.Counter()
    for r in mix_sources(docs).collect():
        mixed[r.source] += len(WORD.findall(r.text))
    assert +mixed == +taken


def test_passages_are_found_where_windows_repeat(spark):
    rng = random.Random(6)
    shared, short = words(rng, 55), words(rng, 30)
    texts = [words(rng, rng.randint(0, 80)) + (shared if i % 3 == 0 else short if i % 3 == 1 else []) + words(rng, 40) for i in range(60)]
    found = repeated_passages(table(spark, [" ".join(t) for t in texts])).collect()
    assert {r.doc_id for r in found} == set(range(0, 60, 3))
    for r in found:  # a span goes on where the words after the passage agree too
        span = " ".join(texts[r.doc_id][r.first : r.last + 1])
        assert " ".join(shared) in span and span in " ".join(texts[r.other])


def test_every_word_of_a_repeated_passage_is_found(spark):
    rng = random.Random(11)
    notices = [words(rng, 50) for _ in range(20)]
    texts = []
    for i in range(200):  # the first document with each notice lacks its last words, the second its first
        a, b = (0, 49) if i < 20 else (1, 50) if i < 40 else (0, 50)
        texts.append(words(rng, 30) + notices[i % 20][a:b] + words(rng, 30))
    runs = [[tuple(t[k : k + 50]) for k in range(len(t) - 49)] for t in texts]
    often = collections.Counter(r for found in runs for r in found)
    expected = {(i, k + j) for i, found in enumerate(runs) for k, r in enumerate(found) if often[r] > 1 for j in range(50)}
    found = repeated_passages(table(spark, [" ".join(t) for t in texts])).collect()
    assert {(r.doc_id, k) for r in found for k in range(r.first, r.last + 1)} == expected


def test_token_counts_equal_the_library():
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, rng = tokenizers.Tokenizer.from_file(path), random.Random(7)
    with open(path, encoding="utf-8") as file:
        counter = TokenCounter(read_merges(file.read()))
    pool = list("  \n\t''aeioustrlvmd019.,!") + ["é", "ß", "你", "\U0001f642", "the", " and", "<|endoftext|>"]
    texts = ["", "a" * 3000, *("".join(rng.choices(pool, k=80)) for _ in range(3000))]
    assert [counter.text(t) for t in texts] == [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]


def test_main_text_leaves_out_what_surrounds_it(spark):
    # Made-up pages of one host; the last is cut off.
    page = """<html><head><title>t</title><script>if (a < b) "<p>no</p>"</script></head><body><header>Site</header><nav><ul><li>Menu</ul></nav>
        <div class="cookie-notice">We use cookies</div><article><h1>Title {0}</h1><p>First &amp; <b>bold</b>
        text {0}<p>Second<br>line</p><form>Name <input></form><div id="comments"><p>Nice!</p></div></article><aside>More</aside><footer>&copy;</footer>"""
    rows = [(i, f"https://example.com/{i}", page.format(i)) for i in range(5)] + [(5, "https://example.com/5", page.format(5)[:450]), (6, None, None)]
    got = {r.page_id: r.main_text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(got[i] == f"Title {i}\nFirst & bold text {i}\nSecond line" for i in range(5))
    assert got[5].startswith("Title 5\nFirst") and got[6] == ""


def test_main_text_keeps_paragraphs_beside_template_text(spark):
    # Made-up pages without article elements; only the first has a second heading with a single paragraph.
    page = "<body><div><h1>Title {0}</h1><p>First {0}</p><p>Second {0}</p>{1}</div><div><h5>Made by us</h5></div></body>"
    more = ["<h2>More</h2><p>Last</p>", "", "", ""]
    rows = [(i, f"https://example.com/{i}", page.format(i, m)) for i, m in enumerate(more)]
    got = {r.page_id: r.main_text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Title {i}\nFirst {i}\nSecond {i}" + "\nMore\nLast" * (i == 0) for i in range(4)}


def test_main_text_of_pages_with_and_without_article_elements(spark):
    # Made-up pages of one host and, without a URL, of none.
    page = "<body><{0}><h1>Title {1}</h1><p>First {1}</p><p>Second {1}</p></{0}><footer>Made by us</footer></body>"
    rows = [(i, "https://example.com/" if i < 6 else None, page.format("div" if i % 2 else "article", i)) for i in range(12)]
    got = {r.page_id: r.main_text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Title {i}\nFirst {i}\nSecond {i}" for i in range(12)}


def test_main_text_beside_scripts_and_named_layouts(spark):
    # Made-up pages: scripts with what looks like markup, layouts named for what they lack, and long comments.
    scripts = ["for(i=0;i<n;i++){x()}", 'a="<b"', "<!-- x", "if(a<b)'</p>'"]
    page = "<body class='no-sidebar'><script>{0}</script><nav>Menu</nav><form><article><h1>Title {1}</h1><p>First {1}</p></article></form>{2}</body>"
    talk = "<div class='comments'><p>" + "I think so too. " * 30 + "</p></div>"
    rows = [(i, f"https://example.com/{i}", page.format(s, i, talk * (i % 2))) for i, s in enumerate(scripts)]
    got = {r.page_id: r.main_text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Title {i}\nFirst {i}" for i in range(4)}


def test_languages_with_many_copies_of_one_text(spark):
    # Made-up texts: one language has a thousand copies of one text, the other twenty texts.
    for many, few in (("en", "de"), ("de", "en"), ("fr", "es")):
        rows = [("the same words again", many)] * 1000 + [(f"zwölf größere Straßen {'ü' * i}", few) for i in range(20)]
        docs = spark.createDataFrame(rows, "text string, lang string")
        found = docs.select("lang", identify_language(F.col("text"), train_languages(docs)).alias("p")).where("lang <> p.lang_pred")
        assert found.count() == 0


def test_held_out_accuracy_on_stored_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0
    model = train_languages(docs.where(~held_out))
    right = docs.where(held_out).select((identify_language(F.col("text"), model)["lang_pred"] == F.col("lang")).cast("int").alias("ok"))
    assert right.agg(F.avg("ok")).first()[0] > 0.97
    scores = docs.where(held_out).select(score_texts(F.col("text"), train_model(docs.where(~held_out))).alias("s"))
    assert scores.agg(F.sum("s.score") > F.sum("s.base_score")).first()[0]
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    judged = judge_quality(docs).join(labels.withColumnRenamed("quality", "good"), "doc_id").groupBy("good").agg(F.avg(F.col("quality.kept").cast("int")))
    kept = dict(map(tuple, judged.collect()))
    assert kept[1] > 0.95 and kept[0] < 0.2


def test_stages_keep_the_columns(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    out = corpus_pipeline.run(spark, sf001)
    assert out.columns == docs.columns and 0 < out.count()
