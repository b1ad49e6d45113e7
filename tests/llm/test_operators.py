"""Each operator against a brute-force version on small rows, odd ones included."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from egress.llm import (
    bpe,
    graph,
    language,
    lines,
    mixing,
    near_vectors,
    queries,
    sharding,
    simhash,
    toxicity,
    urls,
    weighted_sampling,
)
from egress.sources.tables import read_table

DOCUMENTS = "doc_id long, text string"


def components(nodes, linked):
    """The smallest node that each node reaches."""
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in itertools.combinations(sorted(nodes), 2):
        if linked(a, b):
            x, y = sorted((find(a), find(b)))
            root[y] = x
    return {n: find(n) for n in nodes}


def test_differencing_is_close_and_complete():
    sizes = [random.Random(k).randint(1, 9_999) for k in range(2_000)]
    sums = Counter()
    for size, shard in zip(sizes, sharding.difference(sizes, 8)):
        sums[shard] += size
    assert sum(sums.values()) == sum(sizes) and max(sums.values()) - min(sums.values()) <= 10
    assert sharding.difference([], 3) == []
    assert sorted(sharding.difference([5, 5, 5], 3)) == [0, 1, 2]


def test_shards_hold_every_row_once(spark, odd_documents):
    rows = sharding.shard_by_bytes(odd_documents, shards=3).collect()
    assert len(rows) == odd_documents.count()
    for shard in {r["shard"] for r in rows}:
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert len({r["shard"] for r in rows if r["doc_id"] in (4, 5)}) == 1
    assert {r["size"] for r in rows if r["doc_id"] in (1, 2)} == {1}
    assert {r["text_crc32"] for r in rows if r["doc_id"] == 4} == {zlib.crc32(b"the same words stand here twice")}


def test_mix_comes_near_its_targets(spark):
    rows = [(i, "w " * (1 + i % 7), ["a", "b", "c", None][i % 4]) for i in range(4_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(docs).select("source", "mix.*").collect()
    total = sum(r["size"] for r in mixed)
    targets = {r["source"]: r["target"] for r in mixed}
    assert sum(targets.values()) == pytest.approx(1.5 * total)
    for source, target in targets.items():
        mine = [r for r in mixed if r["source"] == source]
        assert target <= 2 * mine[0]["source_size"] + 1e-6
        assert sum(r["taken"] for r in mine) == pytest.approx(target, abs=7)
        assert all(r["taken"] == r["size"] * r["times"] and r["times"] <= 2 for r in mine)
    # Weights 5 and 5 (null is last and starts the weights anew only after three) stop at twice the size.
    assert targets["a"] == pytest.approx(2 * sum(r["size"] for r in mixed if r["source"] == "a"))


def test_mix_of_odd_rows(odd_documents):
    assert mixing.mix_sources(odd_documents).count() == odd_documents.count()
    assert mixing.mix_sources(odd_documents.limit(0)).count() == 0


def test_mix_of_documents_matches_brute_force(spark, sf001):
    mixed = queries.mix_documents(spark, sf001).collect()
    docs = {r["doc_id"]: r for r in read_table(spark, sf001, "documents").collect()}
    assert len(mixed) == len(docs) and {r["doc_id"] for r in mixed} == set(docs)
    sizes = {i: len(re.findall(r"[^ \t-\r]+", r["text"] or "")) for i, r in docs.items()}
    words, largest = Counter(), Counter()
    for i, r in docs.items():
        words[r["source"]] += sizes[i]
        largest[r["source"]] = max(largest[r["source"]], sizes[i])
    # Sources that would pass twice their size stop there, one after another; the others share the rest.
    order = sorted(words, key=lambda s: (s is None, s))
    weights = {s: (5, 2, 1)[n % 3] for n, s in enumerate(order)}
    targets, left = {}, 1.5 * sum(words.values())
    for s in sorted(order, key=lambda s: 2 * words[s] / weights[s]):
        targets[s] = min(2 * words[s], left * weights[s] / sum(w for o, w in weights.items() if o not in targets))
        left -= targets[s]
    taken = Counter()
    for r in mixed:
        source = docs[r["doc_id"]]["source"]
        assert r["size"] == sizes[r["doc_id"]] and r["source_size"] == words[source]
        assert r["target"] == pytest.approx(targets[source]) and r["taken"] in (0, r["size"], 2 * r["size"])
        taken[source] += r["taken"]
    for s in order:
        assert abs(taken[s] - targets[s]) <= largest[s] / 2 + 1


def test_languages_of_mixed_text(spark):
    # Invented sentences.
    english = "the weather is nice and they walk through the old town with their friends"
    german = "das wetter ist schön und sie gehen durch die alte stadt mit ihren freunden"
    greek = "ο καιρός είναι καλός και περπατούν στην παλιά πόλη"
    rows = [(i, t, l) for i in range(5) for t, l in ((english, "en"), (german, "de"), (greek, "el"))]
    model = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    mixed = f"{english}. {german}! {greek}"
    main, score, spans = (a.to_pylist() for a in language.label_texts([mixed, None, "123 !", greek], model))
    assert main[1:] == ["und", "und", "el"] and score[1:3] == [0.0, 0.0] and spans[1:3] == [[], []]
    assert [(mixed[s["start"] : s["end"]], s["lang"]) for s in spans[0]] == [(english, "en"), (german, "de"), (greek, "el")]


def test_best_languages_match_brute_force():
    rng = np.random.default_rng(3)
    lengths = np.array([4, 0, 6, 1])
    scores = rng.normal(size=(lengths.sum(), 3))
    got, at = language._best_languages(scores, lengths, 1.0), 0

    def value(path, part):
        return sum(part[i, l] for i, l in enumerate(path)) - sum(a != b for a, b in itertools.pairwise(path))

    for n in lengths:
        part = scores[at : at + n]
        best = max(value(p, part) for p in itertools.product(range(3), repeat=int(n)))
        assert value(got[at : at + n], part) == pytest.approx(best)
        at += n


def test_language_of_odd_rows(odd_documents):
    rows = {r["doc_id"]: r["lang_pred"] for r in language.predict_languages(odd_documents).collect()}
    assert rows[1] == rows[2] == rows[3] == rows[7] == "und"
    assert language.predict_languages(odd_documents.limit(0)).count() == 0


def test_url_parts_and_rules(spark):
    given = ["https://A.Example.ORG/en/1?x=/", "http://b.com", "no url", None, "x://h/p#f", "http://notorg/en", "ftp://org/x"]
    host, path = urls.split_url(F.col("url"))
    rules = {"org/": urls.ALLOW, "example.org/en/1": urls.BLOCK}
    df = spark.createDataFrame([(u,) for u in given], "url string").select(host.alias("h"), path.alias("p"))
    rows = df.select("h", "p", urls.fitting_rule(F.col("h"), F.col("p"), rules).alias("r")).collect()
    assert [tuple(r) for r in rows] == [
        ("a.example.org", "/en/1", "example.org/en/1"),
        ("b.com", "", None),
        ("", "", None),
        ("", "", None),
        ("h", "/p", None),
        ("notorg", "/en", None),
        ("org", "/x", "org/"),
    ]


def test_judged_pages_match_brute_force(spark, sf001):
    def judge(url):
        _, found, rest = (url or "").partition("://")
        host, path = re.fullmatch(r"([^/?#]*)([^?#]*).*", rest if found else "", re.S).groups()
        host = re.sub("[A-Z]", lambda c: c[0].lower(), host)
        fits = [r for r in queries.URL_RULES if f".{host}".endswith("." + r.split("/", 1)[0]) and path.startswith("/" + r.split("/", 1)[1])]
        return host, path, max(fits, key=len, default=None)

    pages = read_table(spark, sf001, "pages", ["page_id", "url"]).collect()
    found = queries.filter_urls(spark, sf001).collect()
    assert Counter((r["page_id"], r["host"], r["path"], r["rule"]) for r in found) == Counter((p["page_id"], *judge(p["url"])) for p in pages)
    for r in found:
        assert r["verdict"] == queries.URL_RULES[r["rule"]] if r["rule"] else r["verdict"] == ("block" if r["score"] >= 0.5 else "allow")


def test_verdicts_on_unseen_domains(spark):
    """Invented addresses with noise: blocked ones tend to long numbers and parameters. The rules see half of the domains."""
    draw, rows, truth = random.Random(5), [], {}
    for i in range(3_000):
        bad, domain = draw.random() < 0.4, draw.randrange(40)
        digits = draw.randrange(10 ** (9 if (draw.random() < 0.9) == bad else 2))
        rows.append((i, f"http://{'bad' if bad else 'good'}{domain}.{'seen' if domain < 20 else 'new'}/{digits}{'?a=1&b=2' if bad else ''}"))
        truth[i] = "block" if bad else "allow"
    rules = {f"{kind}{d}.seen/": verdict for d in range(20) for kind, verdict in (("bad", urls.BLOCK), ("good", urls.ALLOW))}
    judged = urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).where("rule is null").collect()
    assert len(judged) > 1_000
    assert sum(r["verdict"] == truth[r["page_id"]] for r in judged) > 0.9 * len(judged)


def test_urls_are_learnt_from_rules(spark):
    # Invented addresses: those with many digits are blocked.
    rows = [(i, f"http://{'x' if i % 2 else 'y'}.org/{'a' * 9 if i % 2 else 9 ** 9 + i}") for i in range(200)]
    rows += [(1_000, "http://z.net/aaaaaaaaa"), (1_001, "http://z.net/387420489"), (1_002, None)]
    rules = {"x.org/": urls.ALLOW, "y.org/": urls.BLOCK}
    pages = spark.createDataFrame(rows, "page_id long, url string")
    found = {r["page_id"]: r for r in urls.judge_urls(pages, rules).collect()}
    assert len(found) == len(rows) and found[1_000]["verdict"] == "allow" and found[1_001]["verdict"] == "block"
    assert {r["verdict"] for r in urls.judge_urls(pages, {}).collect()} == {"allow"}


def test_vectors_match_brute_force(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(40, 16))
    near = base[:20] + rng.normal(size=(20, 16)) * rng.uniform(0, 0.25, size=(20, 1)) * 2
    vectors = [*base.tolist(), *near.tolist(), base[0].tolist(), (3 * base[1]).tolist()]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [1.0, None], [1.0, 2.0]]
    df = spark.createDataFrame(list(enumerate([*vectors, *odd])), "vec_id long, embedding array<double>")
    x = np.array(vectors)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = x @ x.T >= 0.9
    want = components(range(len(x)), lambda a, b: linked[a, b])
    rows = {r["vec_id"]: r for r in near_vectors.near_vectors(df).collect()}
    assert len(rows) == len(vectors) + len(odd)
    for i, r in rows.items():
        links = int(linked[i].sum()) - 1 if i < len(x) else 0
        assert (r["n_links"], r["component_id"], r["kept"]) == (links, want.get(i, i), want.get(i, i) == i)


def test_vectors_in_several_slabs(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "SLAB_ROWS", 50)
    rng = np.random.default_rng(2)
    x = np.repeat(rng.normal(size=(100, 8)), 3, axis=0) + rng.normal(size=(300, 8)) * 0.15
    df = spark.createDataFrame(list(enumerate(x.tolist())), "vec_id long, embedding array<double>")
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    links = (x @ x.T >= 0.9).sum(axis=1) - 1
    assert [r["n_links"] for r in near_vectors.near_vectors(df).orderBy("vec_id").collect()] == links.tolist()


def test_samples_collide_like_weighted_jaccard(spark):
    a, b = Counter("a a a b c c d e f g".split()), Counter("a b b c c d d h i".split())
    texts = [(i, " ".join(c.elements())) for i, c in enumerate((a, b, a))]
    df = spark.createDataFrame([*texts, (3, None)], DOCUMENTS)
    made = weighted_sampling.signatures(df, ["doc_id"], samples=200)
    rows = {r["doc_id"]: bytes(r["signature"]) for r in made.collect()}
    same = np.mean([rows[0][k : k + 2] == rows[1][k : k + 2] for k in range(0, 400, 2)])
    want = sum((a & b).values()) / sum((a | b).values())
    assert rows[0] == rows[2] and rows[3] == bytes(400)
    assert same == pytest.approx(want, abs=0.12)


def test_edited_texts(spark, odd_documents):
    docs = odd_documents.dropDuplicates(["doc_id"])
    rows = sorted(docs.collect(), key=lambda r: (r["doc_id"] is not None, r["doc_id"]))
    texts = [r["text"] or "" for r in rows]
    want = {}
    for k, (row, text) in enumerate(zip(rows, texts)):
        cut = len(text) // 4
        edited = text[: len(text) - cut] + texts[(k + 1) % len(texts)][:cut]
        want[row["doc_id"]] = (len(text), hashlib.sha256(edited.encode()).hexdigest())
    got = {r["doc_id"]: (r["n_chars"], r["edited_sha256"]) for r in weighted_sampling.compare_edits(docs).collect()}
    assert got == want
    assert weighted_sampling.compare_edits(odd_documents).count() == odd_documents.count()


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_str(bpe.vocabulary_text())


def test_tree_concatenation_is_exact(tokenizer):
    rng = random.Random(7)
    alphabets = ["abcdefgh", "thandig", "!?.,'\"-", "0123", "éèüßñ", "e\u0301a\u0308", "日本語", "🙂👍🏽", "'s't"]
    for _ in range(300):
        text = "".join(
            "<|endoftext|>" if rng.random() < 0.03 else "".join(rng.choices(rng.choice(alphabets), k=rng.randint(1, 40)))
            for _ in range(rng.randint(1, 60))
        )
        want = tokenizer.encode(text, add_special_tokens=False).ids
        assert bpe.encode_long(tokenizer, text, piece=200).tolist() == want


def test_digests_match_the_library(odd_documents, tokenizer):
    texts = Counter((r["doc_id"], r["text"] or "") for r in odd_documents.collect())
    want = Counter()
    for (doc_id, text), n in texts.items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        raw = b"".join(i.to_bytes(4, "little") for i in ids)
        decoded = tokenizer.decode(ids, skip_special_tokens=False).encode()
        want[doc_id, len(ids), hashlib.sha256(raw).hexdigest(), hashlib.sha256(decoded).hexdigest()] += n
    assert Counter(tuple(r) for r in bpe.token_digests(odd_documents).collect()) == want


def test_lines_match_brute_force(spark):
    long, other = "A line that is long enough to count as a shared passage", "x" * 40
    rows = [(i, f"own {i}\n  {long.upper() if i % 2 else long}\t\n{long}\nend") for i in range(6)]
    rows += [(i, other) for i in range(10, 14)] + [(20, None), (21, ""), (None, long)]
    key = lambda line: re.sub(r"[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\f\r"))
    holders = {}
    for i, text in rows:
        for k in {key(l) for l in (text or "").split("\n")}:
            holders.setdefault(k, []).append(-1 if i is None else i)
    want = {}
    for i, text in rows:
        every = (text or "").split("\n")
        gone = [len(key(l)) >= 40 and len(holders[key(l)]) >= 5 and i != max(holders[key(l)]) for l in every]
        kept = "\n".join(l for l, g in zip(every, gone) if not g)
        want[i] = (len(every), sum(gone), hashlib.sha256(kept.encode()).hexdigest())
    got = {r[0]: tuple(r)[1:] for r in lines.line_digests(spark.createDataFrame(rows, DOCUMENTS)).collect()}
    assert got == want


def test_fingerprints_match_brute_force(odd_documents):
    def brute(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub(r"[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    rows = odd_documents.collect()
    assert all(simhash.fingerprint(r["text"]) == brute(r["text"]) for r in rows)
    got = simhash.near_duplicates(odd_documents)
    assert got.count() == len(rows)
    groups = {r["doc_id"]: r["component_id"] for r in got.collect()}
    assert groups[1] == groups[2] == groups[3] == 1 and groups[4] == groups[5] == 4
    assert simhash.keep_first(odd_documents).count() == len({r["component_id"] for r in got.collect()})
    assert simhash.near_duplicates(odd_documents.limit(0)).count() == 0


@pytest.mark.parametrize("spread", [2, 40])
def test_vantage_point_pairs_are_exact(spread):
    rng = np.random.default_rng(spread)
    points = np.repeat(rng.integers(0, 1 << 63, size=1_500 // spread, dtype=np.uint64), spread)
    for _ in range(3):
        points = points ^ (np.uint64(1) << rng.integers(0, 64, size=len(points), dtype=np.uint64))
    got = Counter()
    for a, b in simhash.near_pairs(points, 4):
        got.update(zip(np.minimum(a, b).tolist(), np.maximum(a, b).tolist()))
    near = np.triu(np.bitwise_count(points[:, None] ^ points[None, :]) <= 4, 1)
    assert got == Counter(zip(*(i.tolist() for i in np.nonzero(near))))


def test_components_of_long_chains(spark):
    nodes = list(range(300))
    random.Random(4).shuffle(nodes)
    links = spark.createDataFrame([*itertools.pairwise(nodes), (500, 501), (7, 7)], "a long, b long")
    got = {r["node"]: r["component"] for r in graph.components(links).collect()}
    assert got == {n: 0 for n in range(1, 300)} | {501: 500}


def test_nearest_examples_are_exact():
    rng = np.random.default_rng(5)
    counts = rng.integers(1, 5, (500, 900)) * (rng.random((500, 900)) < 0.2)
    names = np.array(["".join(p) for p in itertools.product("abcdefghij", repeat=3)][:900])
    names = names[np.argsort(-(counts > 0).sum(axis=0), kind="stable")]
    counts = counts[:, np.argsort(-(counts > 0).sum(axis=0), kind="stable")]
    example, number = np.nonzero(counts)
    index = toxicity.index_of(
        toxicity.Terms(pa.chunked_array([names.tolist()])), number, example, counts[example, number], rng.integers(0, 2, 500), np.arange(500), np.arange(500)
    )
    assert len(index.terms) == 900 > len(index.frequent)
    assert index.importance.min() > 0
    weights = np.where(counts > 0, 1 + np.log(np.maximum(counts, 1)), 0) * index.importance
    weights /= np.linalg.norm(weights, axis=1, keepdims=True)
    for size in (1, 4, 300):
        chosen = [rng.choice(900, size=size, replace=False) for _ in range(20)]
        left_out = [int(index.keys[k]) if k % 2 else -1 for k in range(20)]
        entries, cosines = index.nearest([index.vector(" ".join(names[c])) for c in chosen], left_out)
        for k, (c, got, near) in enumerate(zip(chosen, index.ids[entries], cosines)):
            every = weights[:, c] @ index.importance[c] / np.linalg.norm(index.importance[c])
            if k % 2:
                every[k] = -1
            assert np.allclose(near, np.sort(every)[::-1][: toxicity.NEIGHBOURS], atol=2e-5)
            assert np.allclose(every[got], near, atol=2e-5) and len(set(got.tolist())) == toxicity.NEIGHBOURS


def test_bounds_skip_blocks(monkeypatch):
    # Two groups of examples without a common term: texts of one are never compared with the other.
    rng = np.random.default_rng(2)
    group = np.repeat([0, 1], 640)
    example, number = np.repeat(np.arange(1_280), 12), (rng.integers(0, 60, (1_280, 12)) * 2 + group[:, None]).ravel()
    names = pa.chunked_array([[f"{'xy'[k % 2]}{'abcdefgh'[k // 2 // 8]}{'abcdefgh'[k // 2 % 8]}" for k in range(120)]])
    index = toxicity.index_of(toxicity.Terms(names), number, example, np.ones(len(number)), group, np.arange(1_280), np.arange(1_280))
    computed = []
    add = toxicity.ExampleIndex._add_cosines
    monkeypatch.setattr(toxicity.ExampleIndex, "_add_cosines", lambda *a: (computed.append(a[4].sum()), add(*a)))
    index.nearest([index.vector("xaa xab xac xbd")])
    assert sum(computed) <= 640 // toxicity.BLOCK + 1


def test_no_text_is_its_own_evidence(spark):
    # Made up for the test: one toxic label among equal words, and a copy of that text without a label.
    rows = [(k, f"plain words of number {'abcdefgh'[k]}", 0) for k in range(8)] + [(8, "plain words of nobody", 1)]
    docs = spark.createDataFrame([(k, t) for k, t, _ in rows] + [(9, "plain words of nobody")], DOCUMENTS)
    index = toxicity.build_index(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    found = {r["doc_id"]: r["toxicity"] for r in toxicity.score_texts(docs, index).collect()}
    assert found[8] == found[9] and found[8]["score"] < 0.5
    for doc_id, toxic in found.items():
        assert doc_id not in {e["doc_id"] for e in toxic["evidence"]}


def test_toxicity_of_rare_words(spark):
    # Made up for the test: each abusive word stands in two examples only.
    rows = [(k, f"you are a {'grumbler' if k % 2 else 'twaddler'} and number {'abcdefgh'[k]}", 1) for k in range(4)]
    rows += [(k, f"they are at a table and number {'abcdefgh'[k - 4]}", 0) for k in range(4, 12)]
    index = toxicity.build_index(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    texts = spark.createDataFrame([(0, "what a twaddler"), (1, "what a table"), (2, "unheard")], DOCUMENTS)
    bad, good, none = (r["toxicity"] for r in toxicity.score_texts(texts, index).orderBy("doc_id").collect())
    assert bad["score"] > 0.5 > good["score"] and {e["doc_id"] for e in bad["evidence"][:2]} == {0, 2}
    assert none["score"] == pytest.approx(4 / 12) and none["evidence"] == []


def test_toxicity_on_held_out_rows(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    scored = toxicity.score_documents(docs, labels)
    rows = scored.where("held_out").join(labels, "doc_id").collect()
    assert np.mean([r["predicted"] == r["toxic"] for r in rows]) > 0.9
    learned = scored.where("not held_out").join(labels, "doc_id").collect()
    assert np.mean([r["predicted"] == r["toxic"] for r in learned]) > 0.9
    # Without any label nothing counts as toxic.
    assert {r["predicted"] for r in toxicity.score_documents(docs.limit(5), labels.limit(0)).collect()} == {0}


def test_toxicity_of_odd_rows(spark, odd_documents):
    labels = spark.createDataFrame([(4, 1), (2, 0), (6, 0), (None, 1), (7, None)], "doc_id long, toxic int")
    assert toxicity.score_documents(odd_documents, labels).count() == odd_documents.count()


def fingerprint(text):
    """The SimHash of a text's four-word shingles, written plainly."""
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_brute_force(spark):
    # Invented texts and chains of copies in which one more word was changed each time.
    rng = random.Random(8)
    rows = [(1_000, None), (1_001, " \n"), (1_002, "Two words"), (1_003, "two WORDS")]
    for group in range(12):
        words = [f"w{rng.randrange(400)}" for _ in range(rng.randint(150, 500))]
        for copy in range(8):
            rows.append((rng.randrange(10**6) * 100 + group * 8 + copy, " ".join(words)))
            words[rng.randrange(len(words))] = "Changed"
    prints = {k: fingerprint(t) for k, t in rows}
    want = components(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    got = simhash.near_duplicates(spark.createDataFrame(rows, DOCUMENTS), words=4, distance=4).collect()
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in got} == {k: (f"{prints[k]:016x}", want[k]) for k in prints}
    assert any((prints[a] ^ prints[b]).bit_count() > 4 for a, b in want.items()), "no chain links distant texts"


def test_shards_are_even_and_keep_equal_texts_together(spark):
    rng = random.Random(9)
    texts = ["é" * rng.randint(0, 900) + str(rng.randrange(300)) for _ in range(1_500)] + ["same text"] * 400 + [None, ""]
    rows = sharding.shard_by_bytes(spark.createDataFrame(list(enumerate(texts)), DOCUMENTS), shards=8).collect()
    assert {r["doc_id"]: r["size"] for r in rows} == {k: len((t or "").encode()) + 1 for k, t in enumerate(texts)}
    sums, homes = Counter(), {}
    for r in rows:
        sums[r["shard"]] += r["size"]
        assert homes.setdefault(texts[r["doc_id"]] or "", r["shard"]) == r["shard"]
    assert len(sums) == 8 and max(sums.values()) - min(sums.values()) <= 20
