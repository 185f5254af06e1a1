"""Corpus operations on small made-up rows, against plain Python or an exact round trip."""

import os
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerflow.llm import extraction, language_id, mixing, near_duplicates as near_dup, quality_votes, sharding, url_reputation
from ledgerflow.llm.line_runs import drop_repeated_runs
from ledgerflow.llm.near_duplicates import near_duplicates, without_near_duplicates
from ledgerflow.llm.packing import pack_documents
from ledgerflow.llm.vector_search import nearest_vectors

DOCS = "doc_id long, text string, shard string, spans int"
ODD = [(None, "a lone row without a key", "x", 1), (900, None, "x", 1), (901, "", None, 1), (902, " \n\t", "x", None)]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefg", k=rng.randint(1, 6))) for _ in range(400)]
    base = [[rng.choice(words) for _ in range(rng.randint(1, 90))] for _ in range(25)]
    made = []
    for i in range(90):
        text = list(base[i % 25])
        for _ in range(rng.choice([0, 0, 1, 2, 5])):
            text[rng.randrange(len(text))] = rng.choice(words)
        made.append((i, "\n".join(" ".join(text[k:k + 6]) for k in range(0, len(text), 6)), "x", i))
    return [*made, (3, made[3][1], "x", 3), (500, "long " * 30_000, "x", 0), *ODD]


def _sets(rows):
    out = []
    for key, text, *_ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        out.append((key, {tuple(w[k:k + 5]) for k in range(max(len(w) - 4, 1))} if w else set()))
    return out


def test_near_duplicates_equal_brute_force(spark, rows):
    sets = _sets(rows)
    group = list(range(len(sets)))
    for i, (_, a) in enumerate(sets):
        for j, (_, b) in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((k for (k, _), h in zip(sets, group) if h == g and k is not None), default=None) for g in set(group)}
    got = near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    want = [(k, len(s), least[g]) for (k, s), g in zip(sets, group)]
    order = lambda r: tuple(-1 if x is None else x for x in r)
    assert sorted(((r.doc, r.n_shingles, r.component_id) for r in got), key=order) == sorted(want, key=order)
    assert without_near_duplicates(spark.createDataFrame(rows, DOCS)).columns == ["doc_id", "text", "shard", "spans"]
    assert near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_one_document_of_each_group_stays(spark):
    """Rows sent twice, groups without keys and one key for two copies are reduced to one row each."""
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(7, text), (7, text), (9, text + " more"), (None, "lone words here"), (None, "lone words here"), (None, "Lone words here"),
            (4, "x y"), (4, "X y"), (1, ""), (1, ""), (2, None)]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], DOCS)
    left = without_near_duplicates(docs)
    assert sorted((str(r.doc_id), (r.text or "").lower()[:3]) for r in left.collect()) == [
        ("1", ""), ("1", ""), ("2", ""), ("4", "x y"), ("7", "w0 "), ("None", "lon")]
    assert without_near_duplicates(docs.where("doc_id > 99")).count() == 0


def test_links_between_groups_survive_a_low_estimate(spark):
    """The first two texts share 86 percent, but only 95 of 128 registers, and other texts lead all their buckets."""
    rng = random.Random(17322)
    words = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    core = words(221)
    texts = [core + words(18), core + words(18)]
    for _ in range(4):
        longer = core + words(60)
        texts += [longer + words(1) for _ in range(10)]
    rows = [(i, " ".join(t), "x", 1) for i, t in enumerate(texts)]
    got = {r.doc: r.component_id for r in near_duplicates(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {0: 0, 1: 0} | {i: (i - 2) // 10 * 10 + 2 for i in range(2, 42)}


def test_large_group_of_copies_gives_few_links(spark):
    """Copies that are like each other but mostly unlike their original: as many links as join them, equal to brute force."""
    rng = random.Random(5)
    core = [f"w{i}" for i in range(150)]
    texts = [core]
    for i in range(240):
        text = list(core if i % 3 else texts[rng.randrange(len(texts))])
        for _ in range(rng.randint(1, 8)):
            text[rng.randrange(150)] = f"v{rng.randrange(40)}"
        texts.append(text)
    sets = [near_dup.shingle_set(" ".join(t)) for t in texts]
    apart = [np.setxor1d(sets[0], s).view(np.int64) for s in sets]
    like = lambda i, j: 100 * len(np.intersect1d(sets[i], sets[j])) >= 85 * len(np.union1d(sets[i], sets[j]))

    def joined(links):
        group = list(range(len(sets)))
        for a, b in links:
            group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
        return group

    stars = spark.createDataFrame([(0, i, len(sets[0]), len(sets[i]), apart[i].tolist()) for i in range(1, len(sets))],
                                  "lead long, node long, n_lead long, n long, apart array<long>")
    links = [tuple(r) for r in near_dup._links(stars, 85).collect()]
    assert all(like(a, b) for a, b in links)
    assert len(links) < len(sets)
    assert joined(links) == joined([(i, j) for i in range(len(sets)) for j in range(i) if like(i, j)])


def test_pipeline_drops_copies_from_four_fifths_on(spark):
    words = [f"w{i}" for i in range(104)]
    texts = [words, words[:94] + [f"v{i}" for i in range(10)], words[:84] + [f"u{i}" for i in range(20)]]
    docs = spark.createDataFrame([(i, " ".join(t), "x", 1) for i, t in enumerate(texts)], DOCS)
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()) == [0, 2]


def test_repeated_runs_equal_brute_force(spark):
    rng = random.Random(1)
    rows = [(i, "\n".join(rng.choice(["a b c", "d e", "f", "g h i j k", "l m", ""]) for _ in range(rng.randint(0, 14))), "x", 1)
            for i in range(50)]
    seen, want = {}, {}
    lines = [[line for line in text.split("\n") if line.split()] for _, text, *_ in rows]
    for d, own in enumerate(lines):
        gone = set()
        for i, line in enumerate(own):
            for e, j in seen.get(line, []):
                k = 0
                while i + k < len(own) and j + k < len(lines[e]) and own[i + k] == lines[e][j + k]:
                    k += 1
                if sum(len(x.split()) for x in own[i:i + k]) >= 9:
                    gone.update(range(i, i + k))
            seen.setdefault(line, []).append((d, i))
        want[d] = [line for i, line in enumerate(own) if i not in gone]
    got = drop_repeated_runs(spark.createDataFrame(rows + ODD, DOCS), min_words=9).collect()
    assert {r.doc_id: [x for x in r.text.split("\n") if x.split()] for r in got if r.doc_id is not None and r.doc_id < 900} == want
    assert len(got) == len(rows) + len(ODD)


def test_pipeline_cuts_each_text_once(spark):
    """Dropping documents that lost all their text reads the cut text, and doesn't cut again for it."""
    passage = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(0, passage, 1), (1, passage, 1), (2, f"{passage}\nown line", 1)], "doc_id long, text string, n_chars long")
    kept = corpus_pipeline.drop_passages(spark, docs, "")
    assert kept._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
    assert sorted(map(tuple, kept.collect())) == [(0, passage, 1), (2, "own line", 8)]


def test_packing_round_trip(spark, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    unique = [r for r in {r[0]: r for r in rows}.values() if r[0] is not None] + [(77777, "It's ÉTÉ, 3x Σας\x1cok", "x", 1)]
    pieces = pack_documents(spark.createDataFrame(unique, DOCS), "doc_id", path, 256).collect()
    tokenizer, joined, used = Tokenizer.from_file(path), {}, {}
    for p in sorted(pieces, key=lambda p: p.start):
        joined[p.doc_id] = joined.get(p.doc_id, b"") + bytes(p.ids)
        used.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for key, text, *_ in unique:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert np.frombuffer(joined[key], "<u4").tolist() == ids
    sizes = [sum(n for _, n in used[s]) for s in sorted(used)]
    assert set(sizes[:-1]) == {256} and all(o == sum(n for a, n in u if a < o) for u in used.values() for o, _ in u)


def test_shards_are_a_computable_permutation(spark, rows):
    got = sharding.shuffle_into_shards(spark.createDataFrame(rows, DOCS).repartition(5), ["doc_id", "text"], 8, seed=4).collect()
    assert sorted((r.shard, r.slot) for r in got) == sorted((i % 8, i // 8) for i in range(len(rows)))
    for r in got:
        assert sharding.locate(r.row_number, len(rows), 8, 4) == (r.shard, r.slot)
        assert sharding.row_at(r.shard, r.slot, len(rows), 8, 4) == r.row_number
    assert sharding.shuffle_into_shards(spark.createDataFrame([], DOCS), ["doc_id"], 8).count() == 0


def test_longest_url_rule_wins_and_bad_hosts_are_blocked(spark):
    urls = ["http://A.b.net/x", "https://example.net/en/1", "ftp://example.net", "nothing", None, "http://bad.org/a?u=://c", "http://good.org/#a"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    outcomes = spark.createDataFrame([("bad.org", 1)] * 60 + [("good.org", 0)] * 60 + [("new.org", None)], "host string, bad int")
    rules = [url_reputation.Rule("block", "net/"), url_reputation.Rule("allow", "example.net/en/")]
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_reputation.judge_urls(pages, outcomes, rules).collect()}
    assert got == {0: ("a.b.net", "/x", "net/", "block"), 1: ("example.net", "/en/1", "example.net/en/", "allow"),
                   2: ("example.net", "", None, "allow"), 3: ("", "", None, "allow"), 4: ("", "", None, "allow"),
                   5: ("bad.org", "/a", None, "block"), 6: ("good.org", "/", None, "allow")}


def test_text_measures_equal_plain_counts(spark, rows):
    got = quality_votes.judge_quality(spark.createDataFrame(rows + [(7777, "a b c a b c a\n#x\n#x\n", "x", 1)], DOCS)).collect()
    texts = {r[0]: r[1] or "" for r in rows} | {7777: "a b c a b c a\n#x\n#x\n"}
    for r in got:
        w = re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id])
        windows = [tuple(w[i:i + 3]) for i in range(len(w) - 2)]
        often = {x for x in set(windows) if len(windows) < 5000 and windows.count(x) > 1 or len(windows) > 5000}
        lines = [x for x in texts[r.doc_id].split("\n") if x.split()]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines) == (
            len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in texts[r.doc_id]), len(lines) - len(set(lines)))
        assert r.n_repeat_words == len({i + k for i, x in enumerate(windows) if x in often for k in range(3)})


def test_block_field_labels_held_out_pages():
    field = extraction.BlockField().fit(extraction.training_set(300, 1))
    right = [p == y for x, labels in extraction.training_set(100, 2) for p, y in zip(field.decode(x), labels)]
    assert np.mean(right) > 0.97
    page = "<body><nav><a>Home</a></nav><article><h1>A &amp; B</h1><p>One\n two.<p>Three more words.</article><footer>(c) x</footer>"
    assert field.main_text(page) == "A & B\n\nOne two.\n\nThree more words." and field.main_text(None) == ""


def test_articles_of_odd_and_repeated_pages(spark):
    """All pages are made up for the test; a megabyte of tags that never end must not hold a task."""
    page = "<body><nav><a>Home</a></nav><article><h1>Heading</h1><p>One two three four.</article><footer>(c) x</footer>"
    rows = [(1, page, "x"), (1, page, "x"), (2, None, "x"), (3, "", None), (4, "<a " * 350_000, "x"), (5, "<div>x" * 150_000, "x"),
            (6, '<a ">" ' * 150_000, "x"), (7, "plain", "x")]
    started = time.monotonic()
    found = extraction.extract_articles(spark.createDataFrame(rows, "page_id long, html string, text string").repartition(1)).collect()
    assert time.monotonic() - started < 60
    assert len(found) == 8 and {r.page_id: r.text for r in found if r.page_id < 4} == {1: "Heading\n\nOne two three four.", 2: "", 3: ""}
    assert all(r.n_chars == len(r.text) for r in found)
    assert extraction.extract_articles(spark.createDataFrame([], "page_id long, html string")).count() == 0


def test_articles_of_stored_pages_open_with_their_documents(spark, tables_dir):
    """The number in a page's address names the document that it shows."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").withColumn("doc_id", F.regexp_extract("url", r"/([0-9]{1,18})(?:[/.?#]|$)", 1).try_cast("long"))
    shown = extraction.extract_articles(pages.select("doc_id", "html")).withColumnRenamed("text", "article")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").where("size(split(text, ' ')) > 12").select("doc_id", "text")
    head = lambda c: F.array_join(F.slice(F.split(F.trim(F.regexp_replace(c, r"\s+", " ")), " "), 1, 8), " ")
    both = shown.join(docs, "doc_id").select(F.contains(F.regexp_replace("article", r"\s+", " "), head("text")).cast("int").alias("same"))
    seen = both.agg(F.count("*"), F.avg("same")).first()
    assert seen[0] > 100 and seen[1] > 0.9


def test_vector_search_recall_and_exact_scores(spark):
    x = np.random.default_rng(1).standard_normal((600, 16))
    x[50:60] = x[0]
    data = [(i, v.tolist()) for i, v in enumerate(x)] + [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, [1.0])]
    got = nearest_vectors(spark.createDataFrame(data, "id long, v array<double>"), "id", "v", F.col("id") % 20 == 0, 16).collect()
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    found = 0
    for q in range(0, 600, 20):
        cosines = unit @ unit[q]
        cosines[q] = -2
        mine = [r for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == q]
        found += len({r.vec_id for r in mine} & set(np.argsort(-cosines, kind="stable")[:5].tolist()))
        assert all(abs(r.score - cosines[r.vec_id]) < 1e-12 for r in mine)
    assert found >= 0.9 * 150 and [r.vec_id for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == 0] == [50, 51, 52, 53, 54]


def test_vector_search_returns_all_others_of_a_small_table(spark):
    """Four others for each of five vectors; a count prunes columns, and an empty table has no neighbours."""
    x = np.random.default_rng(8).standard_normal((5, 16))
    table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(x)], "id long, v array<double>, row int")
    found = nearest_vectors(table, "id", "v", F.lit(True), 16)
    assert found.count() == 20
    assert sorted((r.query_id, r.vec_id) for r in found.collect()) == [(i, j) for i in range(5) for j in range(5) if i != j]
    assert nearest_vectors(table.where("id < 0"), "id", "v", F.lit(True), 16).count() == 0


def test_languages_and_mixing(spark):
    rng = random.Random(3)
    made = {"aa": ["abc", "bad", "deed", "cab"], "bb": ["vex", "wyvz", "zyx", "yow"]}
    docs = [(i, " ".join(rng.choices(made[k], k=40)), k) for i, k in enumerate(["aa", "bb"] * 60)]
    table = spark.createDataFrame(docs + [(500, None, "aa"), (501, "123 !", None)], "doc_id long, text string, lang string")
    share = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(100)) / 100
    model = language_id.train(table.where("doc_id < 80"), "text", "lang", share)
    got = {r.doc_id: r.lang_pred for r in language_id.label_languages(table, model).collect()}
    assert got == {i: k for i, _, k in docs} | {500: "und", 501: "und"}
    domains = mixing.train_classifier(table, "text", "lang", share)
    rated = mixing.mixing_rates(mixing.domain_posteriors(table, domains), domains.domains, {"aa": 3, "bb": 1})
    mass = rated.agg(*[F.sum(F.col("n_tokens") * F.col("rate") * F.get("posteriors", F.lit(i))) for i in (0, 1)]).first()
    assert abs(mass[0] - 3 * mass[1]) < 1e-3 * mass[0] and rated.where("rate < 0").count() == 0


def test_language_bound_counts_every_labelled_text(spark):
    """One poor score among very many texts is under the bound; with two of 1000 it is the bound."""
    scores = lambda poor: spark.range(2000).select(F.lit("x" * 70).alias("text"), F.lit("en").alias("lang"),
                                                   F.when(F.col("id") < poor, 0.2).otherwise(0.9).alias("score"))
    assert language_id.least_score(scores(1), "text", "lang") == 0.9
    assert language_id.least_score(scores(4), "text", "lang") == 0.2


def test_pipeline_drops_text_in_no_known_language(spark):
    """All texts are made up for the test, the letter junk too."""
    rng = random.Random(5)
    made = {"aa": ["abc", "bad", "deed", "cab"], "bb": ["vex", "wyvz", "zyx", "yow"]}
    docs = [(i, " ".join(rng.choices(made[k], k=40)), k) for i, k in enumerate(["aa", "bb"] * 60)]
    strange = [(500, "\u0436\u0438\u0437\u043d\u044c " * 30, None), (501, "".join(rng.choices("ghijklmnopqrst", k=300)), None)]
    table = spark.createDataFrame(docs + strange, "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in corpus_pipeline.keep_languages(spark, table, "").collect()) == list(range(120))
    unlabelled = table.withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.keep_languages(spark, unlabelled, "").count() == 122
