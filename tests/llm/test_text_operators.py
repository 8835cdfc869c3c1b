"""Text operators against brute force, on small tables with odd rows. All texts are made up for the tests."""

import hashlib
import tracemalloc
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

import corpus_pipeline
from railbook.llm import (
    embeddings, language, manifest, maxent, merkle, packing, pieces, quality, queries, runs, sharding, simhash, substrings,
    token_files, url_rules)
from railbook.llm.common import tokenizer_file
from railbook.llm.components import components
from railbook.llm.order import with_next
from railbook.llm.rans import Coder, frequencies
from railbook.llm.tokenizing import encoder

WORDS = np.array("the of a river stone walks quickly under seven green lamps while old maps fold Near café Straße 12 end. so".split())


def _text(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


def _documents() -> list[tuple]:
    base, passage = _text(1, 120), _text(2, 30)
    texts = [
        base, base, base.upper(), f"{base} more", None, "", " \n\t ", "one", "two words", _text(3, 4000), passage,
        f"{_text(4, 40)}\n\n{passage}\n{_text(5, 20)}", f"{passage} {passage}", _text(6, 13), "x" * 5000,
        "tab\tand\x0bfeed\x1cunit  double  日本語 🙂", " ".join(["same"] * 50), "<|endoftext|> in a text", *[_text(7, 60)] * 40,
    ]
    # Columns beside id and text carry names that the operators use for results.
    return [(i * 3, t, f"s{i % 2}", i, "kept") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return _documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_words int, score string").repartition(3).checkpoint()


def _sha(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def test_packing_keeps_every_token_once(docs, rows):
    from tokenizers import Tokenizer

    path = tokenizer_file("byte_bpe_50k.json")
    found = packing.pack_documents(docs, path, length=64, open_windows=4).toPandas()
    tokenizer = Tokenizer.from_file(path)
    for doc, text, *_ in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4").tobytes()
        mine = found[found.doc_id == doc].sort_values("start")
        assert b"".join(mine.ids.map(bytes)) == ids and set(mine.doc_tokens) == {len(ids) // 4}
    for _, window in found.sort_values("offset").groupby("sequence_id"):
        lengths = window.ids.map(len).to_numpy() // 4
        assert (np.cumsum(lengths) - lengths == window.offset).all() and lengths.sum() <= 64
    assert packing.pack_documents(docs.limit(0), path).count() == 0


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_are_those_of_the_library(name):
    coder = encoder(tokenizer_file(name))
    letters = [chr(c) for c in range(0x3200) if not 0xD800 <= c < 0xE000]
    texts = [f"{a}{c}{b}" for c in letters for a, b in (("", ""), ("ab", "cd"), ("x'", "s 1"))]
    texts += ["it's we'LL ''s can't__stop 12½ ...", "ΌΣΟΣ e\u0301 \u212b 東京 🙂", " " * 1_200_000, "<|endoftext|> end", "q" * 3000]
    coded = coder.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    assert [t for t, c in zip(texts, coded, strict=True) if coder.encode(t) != np.array(c.ids, "<u4").tobytes()] == []


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_new_words_are_encoded_without_being_kept(name):
    coder = encoder(tokenizer_file(name))
    coder.encode("warm up")
    tracemalloc.start()
    for i in range(100):
        coder.encode(" ".join("".join(chr(97 + int(d)) for d in str(n)) for n in range(i * 1000, i * 1000 + 1000)))
    kept, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert kept < 1_000_000


def test_token_store_round_trip(spark, docs, rows, scratch_dir):
    from tokenizers import Tokenizer

    path = tokenizer_file("word_bpe_49k.json")
    token_files.write_tokens(docs, f"{scratch_dir}/store", path)
    found = token_files.read_tokens(spark, f"{scratch_dir}/store").toPandas().sort_values("doc_id")
    tokenizer, before = Tokenizer.from_file(path), 0
    assert len(found) == len(rows)
    for (_, text, *_), row in zip(rows, found.itertuples(), strict=True):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4").tobytes()
        assert bytes(row.ids) == ids and row.start == before
        before += len(ids) // 4
    token_files.write_tokens(docs.limit(0), f"{scratch_dir}/empty", path)
    assert token_files.read_tokens(spark, f"{scratch_dir}/empty").count() == 0


@pytest.mark.parametrize("n", [0, 1, 4096, 10_001])
def test_entropy_coder_round_trip(n):
    ids = np.random.default_rng(n).zipf(1.3, n).clip(max=999).astype(np.uint32)
    coder = Coder(frequencies(np.bincount(ids, minlength=1000)))
    assert (coder.decode(coder.encode(ids), n) == ids).all()


def test_pieces_match_the_library(docs, rows):
    from sentencepiece import SentencePieceProcessor

    path = tokenizer_file("piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    coded = docs.select("doc_id", pieces.encode("text", path).alias("ids"))
    found = coded.select("doc_id", "ids", pieces.decode("ids", path).alias("back")).toPandas().set_index("doc_id")
    for doc, text, *_ in rows:
        ids = model.encode(text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(found.ids[doc], "<u4").tolist() == ids and found.back[doc] == model.decode(ids)


def test_sharding_moves_rows_only_into_the_new_shard(spark):
    ids = spark.range(20_000).withColumnRenamed("id", "doc_id").union(spark.sql("select cast(null as bigint)"))
    tree = sharding.even_tree(6)
    tree["region 0"]["rack 0"][0] = 3.0
    placed = sharding.numbered(sharding.shard_of(ids, tree, "shard"))
    found = sharding.shard_of(placed, sharding.grown(tree), "later").toPandas()
    assert set(found.later[found.later != found.shard]) == {6}
    share = found.shard.value_counts(normalize=True)
    assert abs(share[0] - 3 / 8) < 0.02 and all(abs(share[i] - 1 / 8) < 0.02 for i in range(1, 6))
    for _, slots in found.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))


def test_fingerprints_locate_edits(spark):
    one = "First line. It has two sentences.\nSecond line.\n\nLast part, alone."
    pairs = [(1, one, one), (2, one, one.replace("Second", "Other")), (3, one, ""), (4, None, ""), (5, "a", "b")]
    a, b = merkle.fingerprint(F.col("a")), merkle.fingerprint(F.col("b"))
    table = spark.createDataFrame(pairs, "id int, a string, b string").select("id", a.alias("a"), b.alias("b"))
    found = {r.id: r for r in table.select("*", merkle.likeness(F.col("a"), F.col("b")).alias("near"),
                                           merkle.edited(F.col("a"), F.col("b")).alias("at")).collect()}
    assert found[1].a == found[1].b and found[1].near == 1 and found[1].at == []
    assert 0.5 < found[2].near < 1 and found[2].at == [1]
    assert found[3].near == 0 and found[4].near == 1 and found[5].near == 0


def test_next_row_in_order(spark):
    ids = [5, 1, 9, 7, 3, 100, 50]
    table = spark.createDataFrame([(i, f"t{i}") for i in ids], "doc_id long, text string")
    found = {r.doc_id: r.following for r in with_next(table, "doc_id", {"text": "following"}).collect()}
    order = sorted(ids)
    assert found == {i: f"t{order[(n + 1) % len(order)]}" for n, i in enumerate(order)}
    assert [r.following for r in with_next(table.limit(1), "doc_id", {"text": "following"}).collect()] == [f"t{ids[0]}"]
    assert with_next(table.limit(0), "doc_id", {"text": "following"}).count() == 0


def _reach(links: dict, nodes: list) -> dict:
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            least = min([label[a], *(label[b] for b in links[a])])
            changed |= least < label[a]
            label[a] = least
    return label


def test_components_of_paths_and_stars(spark):
    pairs = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(8, 30)] + [(3, 3), (200, 7)]
    links = defaultdict(set)
    for a, b in pairs:
        links[a].add(b)
        links[b].add(a)
    label = _reach(links, list(links))
    found = {r.node: r.component for r in components(spark.createDataFrame(pairs, "a long, b long"), "a", "b").collect()}
    assert all(found.get(n, n) == c for n, c in label.items())


def test_simhash_and_groups(docs, rows):
    prints = {}
    for doc, text, *_ in rows:
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
        hashes = [xxh64_intdigest(s, seed=42) for s in shingles]
        prints[doc] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    links = {a: {b for b in prints if (prints[a] ^ prints[b]).bit_count() <= 2} for a in prints}
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert {d: r.print % 2**64 for d, r in found.items()} == prints
    assert {d: r.component_id for d, r in found.items()} == _reach(links, list(prints))
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("paired", [64, 2])
def test_close_fingerprints_are_all_linked(spark, monkeypatch, paired):
    monkeypatch.setattr(simhash, "PAIRED", paired)  # 2: nearly every bucket counts as large
    rng = np.random.default_rng(5)
    base = [int(x) for x in rng.integers(-(1 << 63), (1 << 63) - 1, 20)]
    near = {b ^ int(np.int64(np.uint64(1 << int(rng.integers(64))))) for b in base for _ in range(12)} | set(base)
    bits = {p: p % 2**64 for p in near}
    links = {a: {b for b in near if (bits[a] ^ bits[b]).bit_count() <= 2} for a in near}
    pairs = simhash.close_pairs(spark.createDataFrame([(p,) for p in near], "print long")).collect()
    assert all(r.b in links[r.a] for r in pairs)
    mine = defaultdict(set)
    for r in pairs:
        mine[r.a].add(r.b)
        mine[r.b].add(r.a)
    assert _reach(mine, sorted(near)) == _reach(links, sorted(near))


def test_repeated_passages_leave(docs, rows):
    first, found = {}, {r.doc_id: r for r in substrings.without_repeats(docs).collect()}
    assert len(found) == len(rows)
    for doc, text, source, *_ in rows:
        words = (text or "").encode().split()
        gone = set()
        for i in range(len(words) - 12):
            if first.setdefault(tuple(words[i : i + 13]), doc) < doc:
                gone.update(range(i, i + 13))
        row = found[doc]
        assert (row.n_words, row.n_removed, row.source) == (len(words), len(gone), source)
        assert row.text.encode().split() == [w for i, w in enumerate(words) if i not in gone]
        assert {i for s in row.spans for i in range(s.start, s.start + s.words)} == gone
    assert substrings.without_repeats(docs.limit(0)).count() == 0


def test_factors_across_many_blocks_cover_every_repeated_window(spark):
    rng = np.random.default_rng(11)
    passages = [_text(100 + i, int(n)).split() for i, n in enumerate(rng.integers(13, 60, 12))]
    table = []
    for i in range(300):
        words = []
        for p in rng.choice(len(passages), rng.integers(0, 5)):  # whole passages, parts of them, and edited ones
            part = passages[p][rng.integers(0, 6) : len(passages[p]) - rng.integers(0, 6)]
            if rng.random() < 0.3:
                part[rng.integers(0, len(part))] = f"edit{i}"
            words += part + [f"new{i}"] * int(rng.integers(0, 2))
        table.append((None if i % 97 == 5 else i // 2 * 2 if i % 10 == 1 else i, " ".join(words), i, i, i, i))
    # The last columns have names that the work itself could use.
    docs = spark.createDataFrame(table, "doc_id long, text string, nr int, _id int, _block int, block int").repartition(5)
    first = {}
    for doc, text, *_ in table:
        words, key = text.split(), float("inf") if doc is None else doc
        for i in range(len(words) - 12):
            window = tuple(words[i : i + 13])
            first[window] = min(first.get(window, key), key)
    found = {r.nr: r for r in substrings.without_repeats(docs).collect()}
    assert len(found) == len(table) and sum(r.n_removed for r in found.values()) > 5000
    for doc, text, nr, *_ in table:
        words, key = text.split(), float("inf") if doc is None else doc
        gone = {j for i in range(len(words) - 12) if first[tuple(words[i : i + 13])] < key for j in range(i, i + 13)}
        row = found[nr]
        assert row.text.split() == [w for i, w in enumerate(words) if i not in gone]
        assert (row.doc_id, row._id, row._block, row.block, row.n_removed) == (doc, nr, nr, nr, len(gone))


def test_words_leave_only_if_they_are_the_same():
    words = _text(12, 20)
    block = substrings._Words([7], [words.encode()])
    run = np.array([[0, 2, 0, 8]], np.int32).tobytes()  # all eight windows are said to begin block 2
    for fetched, factors in ((words, [{"start": 0, "words": 20, "block": 2}]), (" ".join(["other"] * 20), []),
                             (words + "s", [{"start": 0, "words": 19, "block": 2}])):
        answers = pa.table({"source": [None, 2], "page": [None, 0], "runs": [run, None], "words": [None, f"{fetched}\n".encode()]})
        assert substrings._Parser(block, 3, answers, 13).factors(0) == factors


@pytest.mark.parametrize("part", [2000, 5])
def test_close_vectors(spark, monkeypatch, part):
    monkeypatch.setattr(embeddings, "PART", part)  # 5: buckets are compared in parts
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(25, 32))
    vectors = [(centres[i % 25] + rng.normal(size=32) * 0.12).tolist() for i in range(300)]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)] + [(300 + i, vectors[0], 0) for i in range(20)]
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [None] * 32, [float("inf")] + [1.0] * 31]
    rows += [(400 + i, v, 0) for i, v in enumerate(odd)] + [(500, vectors[0], None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r for r in embeddings.near_duplicates(table).collect()}
    assert len(found) == len(rows)
    sound = [r for r in rows if r[0] < 400]
    unit = np.array([r[1] for r in sound])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([r[2] for r in sound])
    close = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    count = close.sum(axis=1) - 1
    mine = np.array([found[r[0]].n_links for r in sound])
    assert (mine <= count).all() and mine.sum() >= 0.9 * count.sum() > 0
    assert all((r.n_links, r.component_id) == (0, r.vec_id) for i, r in found.items() if i >= 400)
    assert embeddings.near_duplicates(table.limit(0)).count() == 0


def test_quality_is_learned_and_whole_texts_count(spark):
    good = [_text(i, 150) for i in range(200)]
    bad = [f"{t} {' '.join(w + '%%%' for w in t.split()[:40])}" for t in good]  # the signs stand at the end only
    rows = [(i, t, int(i < 200)) for i, t in enumerate(good + bad)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.train(table.select("doc_id", "text"), table.where("doc_id % 5 <> 0").select("doc_id", "quality"))
    held = table.where("doc_id % 5 = 0").select("quality", quality.score("text", model).alias("score")).toPandas()
    assert ((held.score >= 0.5) == (held.quality == 1)).mean() > 0.9
    odd = spark.createDataFrame([(None,), ("",), ("x" * 1_000_000,)], "text string").select(quality.score("text", model).alias("s"))
    assert all(0 <= r.s <= 1 for r in odd.collect())
    blank = quality.train(table.select("doc_id", "text").limit(0), table.select("doc_id", "quality"))
    assert blank.score([b"a", b""]).tolist() == [0.5, 0.5]


def test_site_rules_and_mined_rules(spark):
    rules = {"net/": "block", "example.net/en/": "allow"}
    urls = ["http://a.example.net/en/1", "http://EXAMPLE.net/de/1?x=/en/", "http://notexample.net/en/1", "http://x.org/shop/deal",
            None, "no scheme", "http://planet", "://b.net"]
    urls += [f"http://s{i}.net/shop/{i}" for i in range(30)] + [f"http://example.net/en/news/{i}" for i in range(30)]
    table = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    found = {r.page_id: r for r in url_rules.filter_urls(table, rules).collect()}
    assert len(found) == len(urls)
    assert [found[i].rule for i in range(8)] == ["example.net/en/", "net/", "net/", None, None, None, None, None]
    assert found[1].host == "example.net" and found[1].path == "/de/1" and found[4].host == found[5].host == ""
    assert found[3].verdict == "block"  # every labelled URL with this part is blocked
    assert [found[i].verdict for i in (4, 5, 6)] == ["allow"] * 3
    assert url_rules.filter_urls(table.limit(0), rules).count() == 0


def test_a_common_token_is_not_blocked_for_the_few_labelled_pages(spark):
    urls = [f"http://s{i}.example.com/de/{i}" for i in range(15)] + [f"http://s{i}.example.com/en/{i}" for i in range(85)]
    urls += [f"http://s{i}.example.org/fr/{i}" for i in range(20)]
    table = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    found = url_rules.filter_urls(table, {"example.com/de/": "block", "org/": "allow"}).collect()
    assert {r.page_id for r in found if r.verdict == "block"} == set(range(15))


def test_a_verdict_may_take_four_tokens(spark):
    whole = ["host:a", "host:b", "path:c", "path:d"]
    rows = [(whole, "block")] * 20 + [([t for t in whole if t != left], "allow") for left in whole for _ in range(20)]
    rules = url_rules.mine(spark.createDataFrame(rows, "tokens array<string>, verdict string"))
    urls = spark.createDataFrame([("http://a.b/c/d",), ("http://a.b/c/e",)], "url string")
    assert {r.url: r.verdict for r in url_rules.judge(urls, rules).collect()} == {"http://a.b/c/d": "block", "http://a.b/c/e": "allow"}


def test_pipeline_stages_keep_columns(spark, docs, rows, scratch_dir):
    table = docs.select("doc_id", "text", "source", F.length("text").alias("n_chars"))
    table.write.parquet(f"{scratch_dir}/documents.parquet")
    docs.select("doc_id", F.lit(1).alias("quality")).write.parquet(f"{scratch_dir}/labels.parquet")
    kept = table
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, scratch_dir)
        assert kept.columns == table.columns
    packed = corpus_pipeline.run(spark, scratch_dir).toPandas()
    assert set(packed.doc_id) == {r.doc_id for r in kept.collect()} < {r[0] for r in rows}


def test_long_urls_are_mined_in_time(spark):
    long = [(["host:x", *[f"path:{i}" for i in range(30)]], "block")] * 10
    rows = long + [(["host:x", f"path:p{i % 7}"], "allow" if i % 2 else None) for i in range(190)]
    rules = url_rules.mine(spark.createDataFrame(rows, "tokens array<string>, verdict string")).collect()
    assert [(len(r.tokens), r.verdict, r.support, r.rarest) for r in rules] == [(30, "block", 0.05, "path:0")]


def _runs(words: list, least: int) -> list:
    """All runs by trying every period."""
    found, seen = [], set()
    for p in range(1, len(words) // 2 + 1):
        start = 0
        while start + p < len(words):
            end = start
            while end + p < len(words) and words[end] == words[end + p]:
                end += 1
            if end - start + p >= max(least, 2 * p) and (start, end + p) not in seen:
                seen.add((start, end + p))
                found.append((start, end - start + p, p))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_are_those_of_every_period():
    rng = np.random.default_rng(0)
    for _ in range(800):
        words = [bytes([97 + x]) for x in rng.integers(0, rng.integers(1, 5), rng.integers(0, 60))]
        if len(words) > 6 and rng.random() < 0.5:
            words = words[:4] + [words[i % 5] for i in range(len(words) - 4)]
        least = int(rng.choice([2, 5, 12]))
        assert runs.find_runs(words, least) == _runs(words, least)


def test_repetitions_collapse_to_one_period(docs, rows, spark):
    found = {r.doc_id: r for r in queries.periodic_passages(docs).collect()}
    assert len(found) == len(rows)
    for doc, text, *_ in rows:
        words = (text or "").encode().split()
        some = _runs(words, 12) if len(words) < 1000 else runs.find_runs(words)
        gone = {i for start, length, period in some for i in range(start + period, start + length)}
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone)
        assert (found[doc].n_runs, found[doc].collapsed_sha256) == (len(some), _sha(kept))
        if text == " ".join(["same"] * 50):
            assert (found[doc].start, found[doc].length, found[doc].period, found[doc].exponent_milli, kept) == (0, 50, 1, 50000, b"same")
    assert runs.periodic_runs(docs.limit(0)).count() == 0


def _field(value) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def _tree(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [_sha("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0]


def test_every_witness_leads_to_the_root(spark, monkeypatch):
    monkeypatch.setattr(manifest, "LEVELS", 1)  # so that a few rows fill several blocks
    langs = ["en"] * 150 + ["de"] * 9 + [None, "fr"]
    rows = [(i, lang, None if i % 9 == 0 else f"Text {i}", "x") for i, lang in enumerate(langs)]
    table = spark.createDataFrame(rows, "doc_id long, lang string, text string, root string").repartition(5)
    leaves = table.withColumn("leaf", manifest.digest("doc_id", "lang", "text"))
    built = manifest.build(leaves, "lang", ["doc_id"]).withColumns({
        "folded": manifest.fold("leaf", "witness"), "other": manifest.fold(manifest.digest("doc_id"), "witness")}).collect()
    groups = {}
    for i, lang, text, _ in rows:
        groups.setdefault(lang, []).append(_sha(_field(i) + _field(lang) + _field(text)))
    subroots = {lang: _tree(leaves) for lang, leaves in groups.items()}
    root = _tree([subroots[lang] for lang in (None, "de", "en", "fr")])
    assert len(built) == len(rows)
    assert {(r.lang, r.subroot, r.root, r.folded) for r in built} == {(lang, s, root, root) for lang, s in subroots.items()}
    assert root not in {r.other for r in built}
    assert manifest.build(leaves.limit(0), "lang", ["doc_id"]).count() == 0


def test_log_scores_count_words_and_favour_known_order(spark):
    order = "alpha beta gamma delta epsilon zeta".split()
    known = " ".join(order * 20)
    rows = [(i, known, True, 1.0) for i in range(60)] + [(100, known, False, 1.0), (101, " ".join(sorted(order * 20)), None, 1.0),
                                                         (102, None, False, 1.0), (103, "Alpha unheard", False, 1.0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, learn boolean, score double").repartition(3)
    found = {r.doc_id: r for r in language.log_scores(table, "learn").collect()}
    total, different = 60 * 121, 7
    assert len(found) == 64 and {r.train_tokens for r in found.values()} == {total}
    assert (found[103].n_tokens, found[103].n_known) == (3, 2)
    base = sum(np.log10((n + 0.1) / (total + 0.1 * (different + 1))) for n in (1200, 0, 60))
    assert found[103].base_score == pytest.approx(base)
    assert found[100].score > found[101].score and found[100].score > found[100].base_score
    assert found[102].n_tokens == 1
    nothing = language.log_scores(table.withColumn("learn", F.lit(None).cast("boolean")), "learn").collect()
    assert {r.n_known for r in nothing} == {0} and all(np.isfinite(r.score) for r in nothing)
    assert language.log_scores(table.limit(0), "learn").count() == 0


def test_kept_words_are_hashed_whatever_white_space_follows(spark, tmp_path):
    texts = ["one two \u2028", "\x85one\x0btwo\t", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r.kept_sha256 for r in queries.repeated_passages(spark, str(tmp_path)).collect()}
    assert found == {i: hashlib.sha256(b" ".join((t or "").encode().split())).hexdigest() for i, t in enumerate(texts)}


def test_long_blocks_are_scored_in_little_memory():
    places, position = np.arange(2_000_000, dtype=np.uint16) % maxent.KINDS, np.arange(2_000_000, dtype=np.int32)
    tracemalloc.start()
    maxent.MaxEnt().log10(places, position)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 40_000_000  # 16 of them are the result


def test_equal_contexts_are_worked_out_once(monkeypatch):
    worked, shares = [], maxent.MaxEnt._shares
    monkeypatch.setattr(maxent.MaxEnt, "_shares", lambda self, rows: worked.append(len(rows[0])) or shares(self, rows))
    places, position = np.arange(100_000, dtype=np.uint16) % 6 * 40, np.arange(100_000, dtype=np.int32)
    model = maxent.MaxEnt()
    model.learn(places, position, np.zeros(maxent.ROWS, np.float32))
    model.log10(places, position)
    assert sum(worked) < 1000


def test_learning_and_scoring_follow_the_softmax_of_each_word():
    chance = np.random.default_rng(5)
    places, position = (chance.integers(0, 90, 600) * 11).astype(np.uint16), (np.arange(600) % 50).astype(np.int32)
    start = chance.normal(size=(maxent.ROWS, maxent.SIDE)).astype(np.float32)
    model, expected, seen = maxent.MaxEnt(start.copy()), start.astype(float), np.zeros(maxent.ROWS)
    scores = np.zeros(600)
    for inner, right in enumerate((places // maxent.SIDE, places % maxent.SIDE)):
        rows = np.array(maxent.weight_rows(maxent.contexts(places, position, slice(0, 600))[inner], inner))
        for weights in (start, expected):
            shares = np.exp(weights[rows].sum(axis=0))
            shares /= shares.sum(axis=1, keepdims=True)
            if weights is start:
                scores += np.log10(shares[np.arange(600), right])
        shares[np.arange(600), right] -= 1
        for feature in rows:
            for row in set(feature.tolist()):
                step = shares[feature == row].sum(axis=0)
                seen[row] += step @ step
                expected[row] -= step / np.sqrt(seen[row] + 1)
    assert model.log10(places, position) == pytest.approx(scores, abs=1e-4)
    model.learn(places, position, np.zeros(maxent.ROWS, np.float32))
    assert model.weights == pytest.approx(expected, abs=1e-4)
