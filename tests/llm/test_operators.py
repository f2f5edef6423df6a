"""Corpus operators against brute force, exact round trips and held-out accuracy, on small tables.

All texts, pages and urls here are made up for the tests.
"""

from __future__ import annotations

import os
import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from amicus.llm import html_text, language, mixing, permutation_index, sharding, simhash, token_store, url_filter, warc
from amicus.llm.html_samples import labelled_pages
from tests.conftest import folder

DOCS = "doc_id bigint, text string, source string, row string"


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Null, empty, repeated and very long texts, null keys and a column name that operators use."""
    words = ["alpha", "beta", "gamma", "delta", "epsilon", "zeta"]
    rng = random.Random(1)
    long_text = " ".join(rng.choices(words, k=60_000))
    rows = [(1, None, "a", "x"), (2, "", "a", None), (3, "One two", None, "x"), (3, "One two", None, "x")]
    rows += [(4, long_text, "b", "x"), (5, long_text + " more", "b", "x"), (None, "alone here", "b", "x")]
    rows += [(10 + i, " ".join(rng.choices(words, k=30)), "ab"[i % 2], "x") for i in range(40)]
    return spark.createDataFrame(rows, DOCS)


def test_language_of_held_out_texts(spark):
    docs = spark.read.parquet(f"{folder('sf0.01')}/documents.parquet")
    held = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language.fit_language_model(docs.where(~held))
    found = docs.where(held).select("lang", language.identify_language(spark, model, F.col("text")).alias("f"))
    rows = found.select("lang", "f.*").collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.98
    assert np.mean([r.accepted for r in rows]) > 0.98
    odd = spark.createDataFrame([(None,), ("",), ("12 !? 3",), ("the and of",), ("x" * 3_000_000,)], "text string")
    got = [r.f.lang_pred for r in odd.select(language.identify_language(spark, model, F.col("text")).alias("f")).collect()]
    assert got[:3] == ["und"] * 3 and got[3] == "en" and got[4] in model.languages


def test_language_pieces_do_not_depend_on_blocks(monkeypatch):
    texts = ["der die das und nicht", "the and of that with this"] * 20
    model = language.train_language_model(texts, ["de", "en"] * 20)
    whole = model.scores(["the and der " * 300, "a"])
    monkeypatch.setattr(language, "BLOCK", 64)
    np.testing.assert_allclose(model.scores(["the and der " * 300, "a"]), whole, atol=1e-5)


def test_near_duplicate_groups_match_all_pairs(spark, odd_docs):
    rows = simhash.near_duplicate_groups(odd_docs, radius=12).collect()
    prints = np.array([r.fingerprint for r in rows], np.int64).view(np.uint64)
    near = np.bitwise_count(prints[:, None] ^ prints[None]) <= 12
    label = np.arange(len(rows))
    while True:
        lower = np.array([label[near[i]].min() for i in range(len(rows))])
        if (lower == label).all():
            break
        label = lower
    for i, row in enumerate(rows):
        keys = [r.doc_id for r, g in zip(rows, label, strict=True) if g == label[i] and r.doc_id is not None]
        assert row.component_id == min(keys, default=None)
    assert len(rows) == odd_docs.count()
    kept = simhash.drop_near_duplicates(odd_docs, radius=12)
    assert kept.count() == len(set(label)) and kept.columns == odd_docs.columns


def test_fingerprint_bits():
    import xxhash

    text = "The quick\tBROWN fox  jumps over É"
    words = text.encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in range(len(words) - 3)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.simhash(text) & (2**64 - 1) == want
    assert simhash.simhash(None) == simhash.simhash(" \n") == 0


def test_tiles_lose_no_link(spark):
    rng = random.Random(3)
    prints = {rng.getrandbits(8) for _ in range(60)} | {rng.getrandbits(62) for _ in range(40)}
    frame = spark.createDataFrame([(p,) for p in prints], "fingerprint bigint")
    for tile_rows in (5, 1000):
        links = {(r.a, r.b) for r in simhash.fingerprint_links(frame, 2, tile_rows).collect()}
        assert all((a ^ b).bit_count() <= 2 for a, b in links)
        near = [(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 2]
        assert _groups(prints, links) == _groups(prints, near)


def _groups(nodes, edges):
    label = {n: n for n in nodes}
    for _ in nodes:
        for a, b in edges:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_main_text_of_held_out_pages():
    pages = list(labelled_pages(300))
    model = html_text.train_page_model(pages[:240])
    right = total = 0
    for page, main in pages[240:]:
        blocks = html_text.leaf_blocks(page)
        marks = model.main_blocks(blocks)
        right += sum((b.text in main) == m for b, m in zip(blocks, marks, strict=True))
        total += len(blocks)
    assert right / total > 0.98
    page = (
        "<body><nav><a href=/>Home</a></nav><article><h1>A &amp; B</h1><script>var x='</p>';</script>"
        "<p>First <b>bold</b>\n text<br>here.<p>Second, unclosed.</article><footer>&copy; us</footer>"
    )
    assert html_text.extract(page, model) == "A & B First bold text here. Second, unclosed."
    assert html_text.extract(None, model) == html_text.extract("", model) == html_text.extract("<<<", model)[:0]


def test_shards_hold_the_mixture(spark, odd_docs):
    rows = sharding.assign_shards(odd_docs, 4, bucket_rows=7).select("row.*", "shard", "slot").toPandas()
    sizes = rows.groupby("shard").size()
    assert len(rows) == odd_docs.count() and sizes.max() - sizes.min() <= 1
    for _, one in rows.groupby("shard"):
        assert sorted(one.slot) == list(range(len(one)))
    per_source = rows.groupby(["source", "shard"]).size().unstack(fill_value=0)
    assert (per_source.max(axis=1) - per_source.min(axis=1)).max() <= 2
    assert sharding.shard_documents(odd_docs.limit(0)).count() == 0


def test_url_rules_and_trees(spark):
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow"}
    urls = {
        "http://WWW.example.com/en/1?x": ("www.example.com", "/en/1", "www.example.com/en/"),
        "https://a.example.com/en/2#f": ("a.example.com", "/en/2", "example.com/en/"),
        "ftp://notexample.com/en/": ("notexample.com", "/en/", "com/"),
        "http://com": ("com", "", None),
        "no host": ("", "", None),
        "://?q": ("", "", None),
        None: ("", "", None),
    }
    rows = [(i, u) for i, u in enumerate(urls)] + [(100 + i, f"http://x{i}.com/{i}") for i in range(20)]
    rows += [(200 + i, f"http://example.com/en/{'long-path/' * 5}{i}") for i in range(20)]
    judged = {r.page_id: r for r in url_filter.judge_urls(spark.createDataFrame(rows, "page_id bigint, url string"), rules).collect()}
    assert len(judged) == len(rows)
    for i, (url, want) in enumerate(urls.items()):
        assert (judged[i].host, judged[i].path, judged[i].rule) == want, url
        assert judged[i].verdict == rules.get(want[2], judged[i].verdict) in ("allow", "block")
    plain = url_filter.judge_urls(spark.createDataFrame([(1, "http://a.org/")], "page_id bigint, url string"), rules)
    assert plain.first().verdict == "allow"


def test_token_store_round_trip(spark, odd_docs, tmp_path):
    from tokenizers import Tokenizer

    for name, end in (("word_bpe_49k.json", 2), ("byte_bpe_50k.json", 50256)):
        definition = Path(os.environ["TOKENIZER_DIR"], name).read_text()
        docs = odd_docs.where("doc_id is not null").dropDuplicates(["doc_id"])
        store = str(tmp_path / name)
        token_store.write_token_store(docs, store, definition, end)
        plain, start = Tokenizer.from_str(definition), 0
        want = {r.doc_id: plain.encode(r.text or "", add_special_tokens=False).ids + [end] for r in docs.collect()}
        for row in token_store.read_token_store(spark, store).orderBy("key").collect():
            assert np.frombuffer(row.ids, "<u4").tolist() == want[row.key]
            assert (row.start, row.n_tokens) == (start, len(want[row.key]))
            start += row.n_tokens
        some = token_store.read_documents(spark, store, [3, 12]).collect()
        assert {r.key: np.frombuffer(r.ids, "<u4").tolist() for r in some} == {k: want[k] for k in (3, 12)}


def test_archives_reject_records_inside_payloads(spark, tmp_path):
    inner = warc.record(99, "http://inside/", b"not a record of the archive", None, False, "2026-01-01T00:00:00Z").decode()
    rows = [(i, f"http://a/{i}\r\nX: y", f"page {i} " + inner * (i % 3)) for i in range(30)]
    rows += [(50, None, None), (51, "u", ""), (52, "u", "page 0 "), (None, "u", "no key"), (53, "u", "é" * 90_000)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").repartition(3)
    want = {r[0]: (r[2] or "").encode() for r in rows}
    for compress in (False, True):
        path = str(tmp_path / f"archive-{compress}")
        warc.write_archives(pages, path, compress=compress)
        got = warc.read_archives(spark, path, split_bytes=1000).collect()
        assert len(got) == len(rows)
        for r in got:
            assert (r.payload_bytes, r.payload_digest) == (len(want[r.key]), warc.payload_digest(want[r.key]))
            first = {51: 50, 52: 0}.get(r.key)
            assert (r.record_type, r.refers_to) == ("revisit" if first is not None else "response", first)
            assert r.payload is None if first is not None else bytes(r.payload) == want[r.key]


def test_neighbours_against_all_vectors(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(600, 8)).astype(np.float32)
    vectors[100:160] = vectors[100]  # copies, whose ties go to the smaller ids
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(1000, None), (1020, [0.0] * 8), (1040, [float("nan")] * 8), (1060, [None] * 8), (1080, [1.0])]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    found = permutation_index.nearest_neighbours(frame, F.col("vec_id") % 20 == 0, k=5, cell_rows=100).toPandas()
    assert sorted(found.query_id.unique()) == list(range(0, 600, 20))
    hits = 0
    for query, one in found.groupby("query_id"):
        score = vectors.astype(float) @ vectors[query].astype(float)
        score[query] = -np.inf
        best = np.lexsort((np.arange(600), -score))[:5]
        one = one.sort_values("rank")
        assert one["rank"].tolist() == [1, 2, 3, 4, 5] and query not in set(one.vec_id)
        np.testing.assert_allclose(one.score, score[one.vec_id], rtol=1e-12)
        hits += len(set(best) & set(one.vec_id))
        if query in (100, 120, 140):
            assert one.vec_id.tolist() == best.tolist()
    assert hits / (5 * 30) >= 0.9
    few = permutation_index.nearest_neighbours(frame.limit(3), F.col("vec_id") == 0)
    assert few.count() == 2
    assert permutation_index.nearest_neighbours(frame.limit(0), F.col("vec_id") == 0).count() == 0


def test_mixture_meets_its_targets(spark):
    rng = random.Random(4)
    vocabulary = {"news": "vote court law city".split(), "code": "loop array class int".split()}
    rows = []
    for i in range(600):
        kind = "news" if i % 4 else "code"
        rows.append((i, " ".join(rng.choices(vocabulary[kind], k=50)), kind))
    docs = spark.createDataFrame([*rows, (None, None, None), (9000, "", None)], "doc_id bigint, text string, domain string")
    model = mixing.fit_domain_model(docs)
    mixed = mixing.mix_to_weights(docs, model, {"code": 0.5, "news": 0.5}).toPandas()
    used = np.stack(mixed.shares) * (mixed.tokens * mixed.rate).to_numpy()[:, None]
    np.testing.assert_allclose(used.sum(axis=0), [15_000, 15_000], rtol=0.02)
    once = mixing.mix_to_weights(docs, model, {"code": 0.5, "news": 0.5}, max_rate=1.0)
    assert once.agg(F.max("copies")).first()[0] <= 1
    assert mixing.mixed_documents(once).columns == docs.columns
    assert mixing.fit_domain_model(docs.limit(0)) is None


@pytest.mark.parametrize(("share", "target"), [(0.55, 0.54), (0.6, 0.58), (0.6, 0.45)])
def test_mixture_of_overlapping_domains_meets_its_targets(spark, monkeypatch, share, target):
    """Every document belongs to both domains, so that rates must move far for a small change."""
    both = F.when(F.col("text").startswith("a"), F.array(F.lit(share), F.lit(1 - share)))
    monkeypatch.setattr(mixing, "_posteriors", lambda *_: both.otherwise(F.array(F.lit(1 - share), F.lit(share))))
    docs = spark.createDataFrame([(i, "ab"[i % 2] + " word" * 49) for i in range(400)], "doc_id bigint, text string")
    model = mixing.DomainModel(["a", "b"], {}, np.zeros((mixing.SHAPES, 2)))
    mixed = mixing.mix_to_weights(docs, model, {"a": target, "b": 1 - target}).toPandas()
    used = np.stack(mixed.shares) * (mixed.tokens * mixed.rate).to_numpy()[:, None]
    np.testing.assert_allclose(used.sum(axis=0) / 20_000, [target, 1 - target], atol=0.001)


def test_scarce_poor_text_removes_no_good_documents(spark, tmp_path):
    rng = random.Random(5)
    vocabulary = {1: "vote court law city".split(), 0: "click buy win now".split()}
    for n_poor, kept_poor in ((4, 4), (200, 30)):
        rows = [(i, " ".join(rng.choices(vocabulary[int(i >= n_poor)], k=50)), int(i >= n_poor)) for i in range(400 + n_poor)]
        docs = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
        sf_dir = str(tmp_path / str(n_poor))
        docs.select("doc_id", "quality", F.lit(0).alias("toxic")).write.parquet(f"{sf_dir}/labels.parquet")
        kept = corpus_pipeline.mix_domains(spark, docs, sf_dir).groupBy("quality").count().collect()
        count = {r["quality"]: r["count"] for r in kept}
        assert count[1] >= 396 and abs(count[0] - kept_poor) <= kept_poor / 2


def test_upper_case_share_counts_every_character():
    for text in ("", "aB", "É" * 3 + "x" * 697, "xY" * 450, ("x" * 9 + "Y") * 700):
        share = mixing.DomainModel([], {}, np.zeros((0, 0))).row(text)[1][2]
        assert share == pytest.approx(sum(map(str.isupper, text)) / max(len(text), 1))


def test_unknown_languages_go_and_mixed_texts_stay(spark):
    docs = spark.read.parquet(f"{folder('sf0.01')}/documents.parquet").where("length(text) > 200")
    for known in (["en"], ["de", "en"], ["de", "en", "es"]):
        model = language.fit_language_model(docs.where(F.col("lang").isin(known)))
        rows = docs.select("lang", "text").collect()
        accepted = model.judge([r.text for r in rows])[1]
        assert np.mean([a for a, r in zip(accepted, rows, strict=True) if r.lang in known]) > 0.99
        assert np.mean([a for a, r in zip(accepted, rows, strict=True) if r.lang not in known]) < 0.05
        some = [[r.text[:150] for r in rows if r.lang == x][:50] for x in known]
        assert model.judge([" ".join(parts) for parts in zip(*some, strict=True)])[1].all()


def test_main_text_keeps_formulas_drawings_and_fallbacks():
    model = html_text.train_page_model(labelled_pages(300))
    page = (
        "<body><article><p>The area is <math><semantics><mrow><mi>a</mi><mspace/><mo>=</mo><msup><mi>r</mi><mn>2</mn></msup>"
        "</mrow><annotation encoding='TeX'>a=r^2</annotation></semantics></math>, as shown before.</p>"
        "<svg><title>icon</title><text>A circle of this size.</text></svg><object data=x><p>The drawing shows a circle.</p></object>"
        "<noscript><p>The table needs no script.</p></noscript></article></body>"
    )
    want = "The area is a=r2, as shown before. A circle of this size. The drawing shows a circle. The table needs no script."
    assert html_text.extract(page, model) == want


def test_entropy_of_whole_urls(spark):
    urls = ["", "aabb", "a" * 4096 + "b" * 4096, "http://é.org/"]
    frame = spark.createDataFrame([(u,) for u in urls], "url string").coalesce(1)
    features = url_filter.lexical_features(F.col("url"), F.lit("h"), F.lit("/"))
    got = [r.entropy for r in frame.select(*features).collect()]
    want = [-sum(u.count(c) / len(u) * np.log2(u.count(c) / len(u)) for c in set(u)) for u in urls]
    np.testing.assert_allclose(got, want, atol=1e-12)


def test_token_dictionary_learns_from_whole_documents(spark, tmp_path, monkeypatch):
    samples = []
    monkeypatch.setattr(token_store, "train_dictionary", lambda found: samples.extend(found) or b"".join(found)[:1000])
    texts = [f"start {i} " + "word " * 2000 + f"end {i}" for i in range(5)]
    definition = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    token_store.write_token_store(docs, str(tmp_path / "store"), definition, 2)
    assert sorted(samples) == sorted(map(token_store.WordEncoder(definition).encode, texts))
