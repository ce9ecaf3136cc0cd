"""Text operators on small rows made up here, against plain Python, exact round trips or labels."""

from __future__ import annotations

import hashlib
import os
import time
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from carewatch.llm import embeddings, fingerprints, language_id, main_text, mixing, ngrams, packing, pii, quality, simhash, toxicity
from carewatch.operators.components import checkpointed, connected_components

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
# Invented texts: nulls, an empty text, one without words, repeats, equal ids and a long one.
ROWS = [
    (1, "the cat sat on the mat and looked at the dog", "en", "a", 44), (2, "The cat sat on the mat and looked at the dog", "en", "a", 44),
    (3, None, None, None, None), (4, "", "en", "b", 0), (5, " \t\n ", "de", "b", 4), (6, "hello", "en", "c", 5),
    (6, "hello", "en", "c", 5), (7, "der hund und die katze\nund noch mehr", "de", None, 36), (None, "no id here at all, none", "en", "a", 23),
    (8, "wort " * 5000, "de", "b", 25000), (9, "é😀 zwei drei vier fünf", "de", "c", 22),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_components_follow_long_chains(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, 101), (101, 100), (7, 7)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 1 for i in range(1, 41)}, 100: 100, 101: 100}


def test_checkpoint_leaves_no_shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffled = lambda: {x for x in disk.getAllFiles().mkString("\n").split("\n") if "shuffle_" in x}
    before = shuffled()
    counts = checkpointed(spark.range(1000).groupBy((F.col("id") % 10).alias("digit")).count())
    end = time.time() + 20
    while (left := shuffled() - before) and time.time() < end:
        time.sleep(0.2)
    assert not left and {r["count"] for r in counts.collect()} == {100}


def test_fingerprint_search_finds_every_link(spark):
    rng = np.random.default_rng(5)
    prints = {int(x) for x in rng.integers(0, 1 << 62, 150)} | {0}
    for value in list(prints)[:60]:
        for flips in range(1, 8):
            prints.add(value ^ sum(1 << int(b) for b in rng.choice(62, flips, replace=False)))
    prints = sorted(prints)
    group = {p: p for p in prints}

    def root(p):
        while group[p] != p:
            p = group[p]
        return p

    for i, a in enumerate(prints):
        for b in prints[i + 1:]:
            if (a ^ b).bit_count() <= 4:
                group[max(root(a), root(b))] = min(root(a), root(b))
    frame = spark.createDataFrame([(p, 1) for p in prints], "fp long, n long")
    found = {r["fp"]: r["component"] for r in simhash.link_fingerprints(frame, 4).collect()}
    assert len(set(found.values())) == len({root(p) for p in prints})
    assert all(found[p] == found[root(p)] for p in prints)


def test_near_duplicates_on_odd_rows(docs, empty):
    rows = simhash.near_duplicates(docs).collect()
    by_id = {r["doc_id"]: r for r in rows}
    assert len(rows) == len(ROWS)
    assert by_id[2]["component_id"] == 1 and by_id[2]["fingerprint"] == by_id[1]["fingerprint"]
    assert {by_id[i]["component_id"] for i in (3, 4, 5)} == {3} and by_id[3]["fingerprint"] == "0" * 16
    kept = simhash.one_per_group(docs).collect()
    assert sorted(r["doc_id"] for r in kept if r["doc_id"]) == [1, 3, 6, 7, 8, 9] and len(kept) == 7
    assert simhash.near_duplicates(empty).count() == 0


def test_personal_data_spans(spark, empty):
    # Addresses and numbers below are invented or published test values.
    text = "é😀 a@b.cc%d@e.fg 1.2.3.4.5.6.7.8 999.1.1.1 card 4111 1111 1111 1111, tel +1 (017) 555-7713 IBAN GB82 WEST 1234 5698 7654 32"
    rows = spark.createDataFrame([(1, text), (2, None), (3, "9" * 30000), (4, "a" * 30000 + "@"), (5, "4111111111111112")], "doc_id long, text string")
    found = {r["doc_id"]: [(s["kind"], text[s["start"]:s["end"]]) for s in r["findings"]] for r in pii.find_personal_data(rows).collect()}
    assert found[1] == [("email", "a@b.cc"), ("email", "%d@e.fg"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8"), ("card", "4111 1111 1111 1111"),
                        ("phone", "+1 (017) 555-7713"), ("iban", "GB82 WEST 1234 5698 7654 32")]
    assert not any(found[i] for i in (2, 3, 4, 5))
    masked = pii.mask_personal_data(rows).where("doc_id = 1").first()["text"]
    assert masked == "é😀 [EMAIL][EMAIL] [IP].[IP] 999.1.1.1 card [CARD], tel [PHONE] IBAN [IBAN]"
    assert pii.mask_personal_data(empty).count() == 0


def test_account_numbers_before_words_and_long_secrets(spark):
    # A published sample account number and an invented token.
    rows = spark.createDataFrame([(1, "AT61 1904 3002 3457 3201 BIC"), (2, "token " + "a1B2" * 5000)], "doc_id long, text string")
    assert [r["text"] for r in pii.mask_personal_data(rows).orderBy("doc_id").collect()] == ["[IBAN] BIC", "token [SECRET]"]


def test_packing_is_a_round_trip(docs, empty):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = tokenizers.Tokenizer.from_file(path)
    rows = packing.pack_documents(docs, packing.read_encoder(path), size=64, keep_ids=True).toPandas()
    for doc_id, text, *_ in ROWS:
        if doc_id in (6, None):
            continue
        own = rows[rows.doc_id == doc_id].sort_values("piece")
        assert [i for ids in own.ids for i in ids] == plain.encode(text or "", add_special_tokens=False).ids + [0]
        assert (own.length.iloc[1:] == 64).all()
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        assert list(sequence.offset) == [0, *np.cumsum(sequence.length)[:-1]] and sequence.length.sum() <= 64
    assert packing.pack_documents(empty, packing.read_encoder(path)).count() == 0
    assert packing.read_encoder(path).encode("a<|endoftext|>b") == plain.encode("a<|endoftext|>b").ids


def test_placing_sends_no_token_ids_to_python(spark):
    pieces = spark.range(40).select(F.col("id").alias("doc_id"), F.lit(0).alias("piece"), (F.col("id") % 7 + 1).alias("length"),
                                    F.col("id").alias("ids_crc32"), F.array(F.col("id").cast("int")).alias("ids"))
    placed = packing.place_pieces(pieces, 8)
    plan = placed._jdf.queryExecution().executedPlan().toString()
    assert "MapInPandas" not in plan and "placed(length#" in plan
    rows = placed.collect()
    assert all(r.ids == [r.doc_id] for r in rows) and len(rows) == 40
    assert sum(r.length for r in rows) <= 8 * len({r.sequence_id for r in rows})


def test_the_fullest_sequence_closes():
    bins = packing.OpenSequences(10, 2)
    # With two open, the third closes the one with 3 places left, so a piece of 3 goes to the other.
    assert [bins.place(n) for n in (6, 7, 8, 3)] == [(0, 0), (1, 0), (2, 0), (0, 6)]


def test_fingerprints_are_sums_over_paragraphs(spark, docs, empty):
    rows = spark.createDataFrame([("one two\nthree four\nfive", "five\none two\nthree four", "five", "one two\nthree four")], "a string, b string, c string, d string")
    v = fingerprints.fingerprint_vector
    got = rows.select((v(F.col("a")) == v(F.col("b"))).alias("order"), (fingerprints.add_vectors(v(F.col("c")), v(F.col("d"))) == v(F.col("a"))).alias("more"),
                      (fingerprints.subtract_vectors(v(F.col("a")), v(F.col("c"))) == v(F.col("d"))).alias("less"),
                      (v(F.col("c")) == v(F.col("d"))).alias("other")).first()
    assert tuple(got) == (True, True, True, False)
    found = {r["doc_id"]: r for r in fingerprints.compare_with_edits(docs).collect()}
    assert len(found) == 10
    order = [i for i, *_ in sorted({(i, t or "") for i, t, *_ in ROWS if i is not None}, reverse=True)]
    texts = {i: t or "" for i, t, *_ in ROWS}
    for at, i in enumerate(order):
        after = texts[order[at + 1]] if at + 1 < len(order) else texts[None]
        half = len(texts[i]) // 2
        assert found[i]["edited_sha256"] == hashlib.sha256((texts[i][:len(texts[i]) - half] + after[:half]).encode()).hexdigest()
    assert fingerprints.compare_with_edits(empty).count() == 0


def test_mixture_meets_its_targets(spark, docs, empty):
    rng = np.random.default_rng(2)
    made = [(i, "w " * int(rng.integers(1, 80)), None, "abcd"[min(3, int(rng.integers(0, 9)) // 2)], 0) for i in range(900)]
    rows = mixing.mixture_report(spark.createDataFrame(made, DOCS)).toPandas()
    sizes = {s: sum(len(t.split()) for _, t, _, x, _ in made if x == s) for s in "abcd"}
    weights, targets, left = dict(zip("abcd", (3, 1, 2, 3))), {}, 1.5 * sum(sizes.values())
    while True:
        free = [s for s in sizes if s not in targets]
        over = [s for s in free if left * weights[s] / sum(weights[x] for x in free) > 2 * sizes[s]]
        if not over:
            targets |= {s: left * weights[s] / sum(weights[x] for x in free) for s in free}
            break
        for s in over:
            targets[s] = 2 * sizes[s]
        left = 1.5 * sum(sizes.values()) - sum(targets.values())
    for size, own in rows.groupby("source_size"):
        want = next(targets[s] for s in sizes if sizes[s] == size)
        assert own.target.iloc[0] == pytest.approx(want) and own.taken.sum() == pytest.approx(want, rel=0.01)
    assert (rows.taken <= 2 * rows["size"]).all()
    assert mixing.mixture_report(docs).count() == len(ROWS)
    assert mixing.mixture_report(empty).count() == 0 and mixing.mixed_documents(empty).count() == 0


def _labelled(spark, n=400):
    """Invented texts of two languages; toxic ones hold made-up abusive words, bad ones are shouted signs."""
    rng, rows = np.random.default_rng(1), []
    words = {"en": "the cat sees this house with that other thing where they would stay".split(), "de": "der hund sieht dieses haus und eine andere sache die bleibt".split()}
    for i in range(n):
        lang = ("en", "de")[i % 2]
        text = list(rng.choice(words[lang], 30))
        toxic, good = int(i % 5 == 0), int(i % 7 != 0)
        if toxic:
            text[3] = text[17] = str(rng.choice(["zorgface", "zorghead"]))
        text = " ".join(text)
        rows.append((i, text if good else text.upper().replace(" ", "!! #"), lang, toxic, good))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int, quality int")


def test_toxicity_separates_held_out_texts(spark, docs):
    rows = _labelled(spark)
    model = toxicity.fit(rows.where("doc_id < 300"))
    tried = toxicity.score_toxicity(rows.where("doc_id >= 300"), model).toPandas()
    assert (tried.predicted == tried.toxic).mean() > 0.95
    odd = toxicity.score_toxicity(docs, model).toPandas()
    assert len(odd) == len(ROWS) and odd.score.between(0, 1).all() and not odd.predicted[odd.text.isna()].any()


def test_toxicity_uses_every_word_beginning(spark, monkeypatch):
    rows = _labelled(spark, 200)

    def evidence(slots):
        monkeypatch.setattr(toxicity, "SLOTS", slots)
        model = toxicity.fit(rows)
        return [r["evidence"] for r in toxicity.with_evidence(rows, model).orderBy("doc_id").collect()]

    whole = evidence(1 << 16)
    assert any(whole) and evidence(40) == pytest.approx(whole, abs=1e-5) and evidence(1) == pytest.approx(whole, abs=1e-5)


def test_languages_of_held_out_texts(spark, docs):
    rows = _labelled(spark)
    model = language_id.fit(rows.where("doc_id < 300"))
    tried = language_id.identify_language(rows.where("doc_id >= 300"), model).toPandas()
    assert (tried.lang_pred == tried.lang).all()
    odd = {r["doc_id"]: r["lang_pred"] for r in language_id.identify_language(docs, model).collect()}
    assert odd[3] == odd[4] == odd[5] == "und" and odd[7] == "de"


def test_quality_keeps_clean_and_drops_shouted_texts(spark, empty):
    rows = _labelled(spark)
    rated = quality.rate_quality(rows, rows.where("doc_id < 300").select("doc_id", "quality")).toPandas()
    assert (rated.kept == (rated.quality == 1)).mean() > 0.98
    assert quality.rate_quality(empty, rows.select("doc_id", "quality")).count() == 0


def test_models_learn_from_all_labelled_texts(spark, monkeypatch):
    docs = spark.range(300_000).select(F.col("id").alias("doc_id"), F.lit("a text").alias("text"), F.lit("en").alias("lang"))
    labels = docs.select("doc_id", F.lit(1).alias("quality"), F.lit(0).alias("toxic"))
    seen, fit = [], quality.fit
    monkeypatch.setattr(quality, "fit", lambda trusted: seen.append(trusted.count()) or fit(trusted.limit(10)))
    quality.rate_quality(docs, labels)
    assert seen == [docs.where(f"pmod(xxhash64(doc_id, 'limit'), 2) = {i}").count() for i in (0, 1)] and sum(seen) == docs.count()
    assert toxicity.labelled_texts(docs, labels).count() == docs.count()
    monkeypatch.setattr(ngrams, "BROADCAST_LABELS", 10)
    assert toxicity.labelled_texts(docs, labels).count() == docs.count()


def test_quality_limits_and_model_use_every_trusted_text(spark, monkeypatch):
    rows, limits, measured = _labelled(spark, 60), quality.language_limits, []
    monkeypatch.setattr(quality, "language_limits", lambda m: measured.append(m) or limits(m))
    rated = quality.rate_quality(rows, rows.select("doc_id", "quality")).orderBy("doc_id").collect()
    good = rows.where("quality = 1")
    assert sorted(r.doc_id for r in measured[0].collect()) == sorted(r.doc_id for r in good.collect())
    whole = quality.with_perplexity(rows, quality.fit(good)).orderBy("doc_id").collect()
    assert [r.log_perplexity for r in rated] == pytest.approx([r.log_perplexity for r in whole], abs=1e-6)
    alone = quality.rate_quality(rows, rows.where("doc_id = 1").select("doc_id", "quality"))
    assert alone.where("kept").count() == rows.count()  # one trusted text sets no limit


def test_quality_model_takes_few_tasks(spark):
    good, context = _labelled(spark, 60), spark.sparkContext
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        context.setJobGroup("quality model", "fit")
        quality.fit(good)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    tracker = context.statusTracker()
    stages = {s for job in tracker.getJobIdsForGroup("quality model") for s in tracker.getJobInfo(job).stageIds}
    tasks = sum(info.numCompletedTasks for info in map(tracker.getStageInfo, stages) if info)
    assert tasks < 45 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_continuation_counts_of_every_order(spark):
    grams = {"abcde": 3, "xbcde": 1, "xbcdf": 2, "bbbbb": 5}
    found = ngrams.all_orders(spark.createDataFrame(list(grams.items()), "gram string, n long"), 5).collect()
    longer = {k: {g[-k - 1:] for g in grams} for k in range(1, 5)}
    want = {(k, g[1:]): sum(x[1:] == g[1:] for x in longer[k]) for k in longer for g in longer[k]}
    assert {(r["k"], r["gram"]): r["a"] for r in found} == want | {(5, g): n for g, n in grams.items()} and len(found) == len(want) + 4


def test_scoring_holds_few_characters_at_once():
    texts = [f"text {i} of many " * 60 for i in range(2_000)]
    table = quality.GramTable(np.arange(1, 9), np.zeros(8, np.float32))
    model = quality.PerplexityModel(table, None, 5, -1.0)
    model.log_perplexity(["first"])
    tracemalloc.start()
    try:
        model.log_perplexity(texts)
        assert tracemalloc.get_traced_memory()[1] < 40e6
    finally:
        tracemalloc.stop()


def test_perplexity_uses_every_ngram(spark, monkeypatch):
    rows = _labelled(spark, 60)

    def measured(slots):
        monkeypatch.setattr(quality, "SLOTS", slots)
        model = quality.fit(rows.where("doc_id < 40"))
        return [r["log_perplexity"] for r in quality.with_perplexity(rows, model).orderBy("doc_id").collect()]

    assert measured(300) == pytest.approx(measured(1 << 16), abs=1e-5)


def test_main_text_of_pages(spark):
    # Invented pages.
    page = ("<html><head><title>T</title><script>var a='</p>';</script></head><body><header>Top</header><nav><ul><li>Menu</ul></nav>"
            "<div class='ad'>Buy</div><article><h1>Title &amp; more</h1><p><b>First  line.<br><p>Of.</p><aside>Side</aside><p>Last\none</p>"
            "<section id='comments'><p>A reader's remark</p></section></article><footer>&copy; x</footer>")
    assert main_text.main_text(page) == "Title & more\n\nFirst line.\n\nOf.\n\nLast one"
    long = "A sentence that runs on for quite a while and says little. " * 3
    assert main_text.main_text(f"<body><div class=menu>Home</div><div><p>{long}</p><p>End.</p></div><div class=footer>Imprint</div>") == f"{long.strip()}\n\nEnd."
    assert main_text.main_text(None) == main_text.main_text("") == main_text.main_text("<nav>x</nav>") == ""


def test_text_outside_teaser_articles_is_kept():
    # Invented page.
    long = "A sentence that runs on for quite a while and says little. " * 3
    page = f"<article><p>Card one</p></article><article><p>Card two</p></article><div><p>{long}</p><p>End.</p></div>"
    assert main_text.main_text(page) == f"{long.strip()}\n\nEnd."
    assert main_text.main_text("<article><p>Short.</p></article><div class='ad'>" + long + "</div>") == "Short."


def test_names_that_cover_most_text_drop_nothing():
    # Invented pages.
    long = ("A sentence that runs on for quite a while and says little. " * 3).strip()
    for page in (f"<div class='content has-sidebar'><article><p>{long}</p></article><div class='sidebar'>Side</div></div>",
                 f"<div class='elementor-widget'><p>{long}</p></div><div class='elementor-widget elementor-widget-menu'>Home</div>",
                 f"<form><div id='comments'>Nice</div><p>{long}</p></form>"):
        assert main_text.main_text(page) == long
    assert main_text.main_text(f"<p>Before</p><svg/><p>{long}</p>") == f"Before\n\n{long}"
    assert main_text.main_text(f"<script src=/js/>var a = 1</script><p>{long}</p>") == long


def test_short_pieces_beside_the_body_are_kept():
    # Invented page.
    long = ("A sentence that runs on for quite a while and says little. " * 3).strip()
    page = (f"<div><p>Elsewhere</p></div><div class='ad'>Buy</div><div><h1>Title</h1><div class='share'>Share</div><p>{long}</p>"
            "<div class='ad'>Buy</div><p>End.</p></div><div class='ad'>Buy</div><div><p>Imprint</p></div>")
    assert main_text.main_text(page) == f"Title\n\n{long}\n\nEnd."


def test_embedding_links_match_plain_products(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(120, 24))
    x[60:100] = x[:40] + rng.normal(scale=0.2, size=(40, 24))
    x[100:110] = x[0]
    rows = [(i, [float(v) for v in r]) for i, r in enumerate(x)] + [(200, None), (201, [0.0] * 24), (202, [float("nan")] * 24), (203, []), (204, [1.0])]
    found = {r["vec_id"]: r for r in embeddings.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = unit @ unit.T >= 0.9
    assert all(found[i]["n_links"] == links[i].sum() - 1 for i in range(120))
    assert all(found[i]["component_id"] <= i and (found[i]["component_id"] == found[j]["component_id"]) for i in range(120) for j in np.flatnonzero(links[i]))
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in range(200, 205))


def test_tiles_are_compared_in_little_memory():
    rng = np.random.default_rng(6)
    x = rng.normal(size=(6000, 40)) * np.linspace(3, 0.2, 40)
    x[1::3] = x[::3] + rng.normal(size=(2000, 40)) * 0.3
    x /= np.linalg.norm(x, axis=1)[:, None]
    want = np.argwhere(x[:3000] @ x.T >= 0.9)
    tracemalloc.start()
    found = list(embeddings.linked_pairs(x[:3000], x, np.eye(40), 0.9))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    got = np.concatenate([np.column_stack(pair) for pair in found])
    assert len(want) > 3000 and sorted(map(tuple, got.tolist())) == sorted(map(tuple, want.tolist()))
    assert peak < 40e6, peak
