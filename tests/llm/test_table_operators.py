"""Similar documents, components, benchmark leaks, neighbours and web archives against brute force."""

import gzip
import hashlib
import io
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from furrow.llm import components, decontaminate, nearest, similar_documents, warc

ITEM = "Anna has 5 apples and gives 2 kg of pears to the old baker near the river every single morning"


class Sized(io.BytesIO):
    """A file in memory that knows its size."""

    def size(self):
        return len(self.getvalue())


def roots(links, nodes):
    parent = {n: n for n in nodes}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {n: root(n) for n in nodes}


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 120)] + [(7, 7)]
    got = components.connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert {r.node: r.root for r in got.collect()} == roots(edges, {x for e in edges for x in e})


def test_similar_documents_match_all_pairs(spark):
    draw = np.random.default_rng(8)
    words = [f"w{i}" for i in range(300)]
    rows = [(9000, None), (9001, ""), (9002, "One two"), (9003, "one  TWO"), (9004, " ")]
    for group in range(12):
        base = list(draw.choice(words, 120))
        for copy in range(30):
            text = list(base)
            for _ in range(copy % 6):
                text[draw.integers(120)] = draw.choice(words)
            rows.append((group * 100 + copy, " ".join(text)))
    got = similar_documents.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"))
    sets = {}
    for i, text in rows:
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(len(w) - 4, 1))} if w else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    expected = roots(links, sets)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got.collect()} == {i: (len(s), expected[i]) for i, s in sets.items()}


def test_sets_of_many_texts_take_little_memory():
    texts = pa.array([" ".join(f"w{i * k}" for i in range(300)) for k in range(1, 2001)])
    tracemalloc.start()
    count = sum(len(sets) for _, sets in similar_documents.sliced_sets(texts))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert count == 2000 and peak < 50_000_000


def test_texts_of_one_template_do_not_form_a_cluster(spark):
    draw = np.random.default_rng(10)
    template = [f"t{i}" for i in range(120)]
    texts = [" ".join(template + [f"w{i}" for i in draw.integers(0, 1 << 40, 120)]) for _ in range(150)]
    rows = list(enumerate(texts + [f"{text} end" for text in texts[:20]]))
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    sketched = similar_documents.sketches(documents, "doc_id", "text").cache()
    names = {r.set_id: r.doc_id for r in sketched.collect()}
    pairs = {tuple(sorted((names[r.a], names[r.b]))) for r in similar_documents.candidate_pairs(sketched).collect()}
    assert pairs == {(i, i + 150) for i in range(20)}
    whole, cut = ({(r.band, r.set_id) for r in similar_documents.shared_bands(sketched, most).collect()} for most in (4096, 7))
    assert whole == cut
    met = similar_documents.shared_bands(sketched, 7).groupBy("part", "band").agg(F.collect_set("set_id").alias("sets")).collect()
    assert max(len(r.sets) for r in met) <= 14
    together = {(r.band, a, b) for r in met for a in r.sets for b in r.sets}
    assert together == {(k, a, b) for k, a in whole for j, b in whole if j == k}


def test_one_row_of_each_group_stays_whatever_its_key(spark):
    one, two, three = ("one text about the sea and the wind", "another text on houses and old trees", "a third on bread and salt")
    rows = [(None, one), (None, two), (4, two), (3, two), (5, three), (5, three), (5, "the same key but other words"), (None, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    got = [tuple(r) for r in similar_documents.without_near_copies(documents).collect()]
    assert sorted(got, key=str) == sorted([rows[i] for i in (0, 3, 4, 6, 7)], key=str)


def test_only_possible_members_are_joined(spark):
    documents = spark.range(-3000, 3000).selectExpr("id as doc_id", "cast(id as string) as text")
    members = documents.where("doc_id % 100 = 0").select("doc_id")
    kept = [r.doc_id for r in similar_documents.possible_members(documents, members, "doc_id").collect()]
    assert set(kept) >= set(range(-3000, 3000, 100)) and len(kept) < 100
    assert similar_documents.possible_members(documents, members.limit(0), "doc_id").count() == 0


def test_blocks_of_a_cluster_meet():
    draw = np.random.default_rng(9)
    base = np.unique(draw.integers(1, 1 << 60, 200).astype(np.uint64))
    sets = [np.unique(np.concatenate([base[draw.random(len(base)) > 0.05], draw.integers(1, 1 << 60, 5).astype(np.uint64)])) for _ in range(90)]
    pairs = similar_documents.linked_pairs(sets, list(range(40)), list(range(40, 90)))
    close = [
        (a, b) for a in range(40) for b in range(40, 90)
        if 100 * len(np.intersect1d(sets[a], sets[b])) >= 80 * len(np.union1d(sets[a], sets[b]))
    ]
    assert roots(pairs, range(90)) == roots(close, range(90))


def test_changed_questions_are_found(spark):
    changed = ITEM.replace("Anna", "Berta").replace("5", "17").replace("2 kg", "9 kg")
    other = "Nothing of this kind stands here but many other quite ordinary words about the weather and the sea"
    rows = [(1, f"Before it. {ITEM} after."), (2, f"Before it. {changed}"), (3, other), (4, None), (5, ITEM.upper())]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, ITEM), (8, None), (9, "short")], "item_id long, text string")
    got = {r.doc_id: r.exact for r in decontaminate.benchmark_leaks(documents, benchmark).collect()}
    assert got.keys() == {1, 2, 5} and not got[2]
    assert {r.doc_id for r in decontaminate.without_leaks(documents, benchmark).collect()} == {3, 4}


def test_questions_without_windows_are_found_as_a_whole(spark):
    # Made-up questions: short, sums, names, title case, and Chinese, Japanese and Thai, which write no spaces.
    items = [
        "Who wrote Faust?", "What is 12.5 + 7 - 3?", "Do Anna Berta Carl Dora Emil Fritz Gustav Heinrich Ida Jonas sing?",
        "The Great Old House Near The Small Green River", "水的沸点是多少度？", "富士山の高さは何メートルですか",
        "น้ำเดือดที่กี่องศา", "how many legs does a common spider have", "水是什么。 火是什么。 土是什么。 风是什么。 金是什么。 木是什么。 日是什么。 月是什么。 山是什么。",
    ]
    rows = [(i, f'They asked, "{text}" and left') for i, text in enumerate(items)]
    rows += [(10 + i, f"我们昨天问{text}然后走了") for i, text in enumerate(items) if text[0] > "\u2000"]
    rows += [(30, "Who wrote this? Faust"), (31, "What is 12.5 - 7 + 3?"), (32, "What is 12 5 + 7 - 3"), (33, "水的沸点"), (34, None), (35, "")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([*enumerate(items), (90, None), (91, "?!")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): (r.matched, r.exact) for r in decontaminate.benchmark_leaks(documents, benchmark).collect()}
    assert got == {(i, i % 10): (1.0, True) for i, _ in rows if i < 30}


def test_leaks_are_dropped_whatever_their_key(spark):
    rows = [(None, f"Before it. {ITEM}"), (None, "clean"), (1, f"{ITEM}. After it"), (1, "clean too")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, ITEM)], "item_id long, text string")
    assert {r.text for r in decontaminate.without_leaks(documents, benchmark).collect()} == {"clean", "clean too"}


def test_neighbours_have_high_recall(spark):
    draw = np.random.default_rng(10)
    vectors = draw.normal(size=(1500, 24)) + 3 * draw.normal(size=(10, 24))[draw.integers(10, size=1500)]
    vectors[20] = vectors[21] = vectors[22]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(5000, None), (5100, [0.0] * 24), (5200, [float("nan")] * 24), (5300, [None] * 24)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest.nearest_neighbours(df, F.col("vec_id") % 20 == 0, block=400, queries=40).collect()
    found = 0
    for q in range(0, 1500, 20):
        distance = np.sqrt(((vectors - vectors[q]) ** 2).sum(axis=1))
        order = [i for i in np.lexsort((np.arange(1500), distance)) if i != q][:10]
        own = sorted((r for r in got if r.query_id == q), key=lambda r: r["rank"])
        assert len(own) == 10 and all(r.score == pytest.approx(distance[r.vec_id]) for r in own)
        found += len(set(order) & {r.vec_id for r in own})
    assert found >= 0.95 * 10 * 75
    assert {r.query_id for r in got} == set(range(0, 1500, 20))


def test_archives_round_trip(spark):
    long = "<p>é" + "a" * 200
    rows = [(3, "http://a/ b\r\n", long), (1, None, long), (2, "http://c", "short"), (4, "http://d", "short"), (5, "u", None), (-6, "v", "b" * 100)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r for r in warc.read_archives(warc.write_archives(pages), with_payload=True).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items() if r.record_type == "revisit"} == {3: ("revisit", 1)}
    for i, _, html in rows:
        payload = (html or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())


@pytest.mark.parametrize("compressed", [True, False])
def test_damaged_archives_give_up_only_the_damaged_record(compressed):
    parts = [warc.record(i, f"http://{i}", b"x%d " % i * 400, None, "2024-01-01T00:00:00Z") for i in range(5)]
    parts = [gzip.compress(p, mtime=0) for p in parts] if compressed else parts
    damaged = bytearray(b"".join(parts))
    at = len(parts[0]) + len(parts[1]) - 40  # deliberately broken for the test: a byte of the second record
    damaged[at] ^= 0xFF
    found = list(warc.salvage(Sized(bytes(damaged[:-30]))))
    kept = [warc.page_of(f["fields"]["warc-record-id"]) for f in found if "fields" in f]
    gaps = [(f["offset"], f["length"]) for f in found if "damage" in f]
    assert kept == [0, 2, 3]
    start = sum(map(len, parts[:4]))
    assert gaps == [(len(parts[0]), len(parts[1])), (start, len(parts[4]) - 30)]


def _archive(count):
    return [warc.record(i, f"http://{i}", b"y%d " % i * 300, None, "2024-01-01T00:00:00Z") for i in range(count)]


def _pages_and_damage(data):
    found = list(warc.salvage(Sized(bytes(data))))
    assert sum(f["length"] for f in found) == len(data)
    return [warc.page_of(f["fields"]["warc-record-id"]) for f in found if "fields" in f], [f["damage"] for f in found if "damage" in f]


def test_a_member_may_hold_many_records():
    parts = _archive(9)
    whole = gzip.compress(b"".join(parts), mtime=0)
    assert _pages_and_damage(whole) == (list(range(9)), [])
    assert _pages_and_damage(gzip.compress(b"".join(parts[:4])) + gzip.compress(b"".join(parts[4:]))) == (list(range(9)), [])
    parts[3] = parts[3].replace(b"y3 y3", b"y3 z3", 1)  # deliberately broken for the test: its digest no longer fits
    pages, damage = _pages_and_damage(gzip.compress(b"".join(parts)))
    assert pages == [0, 1, 2, 4, 5, 6, 7, 8]
    assert damage == [f"digest, {len(parts[3])} bytes inside the member"]


@pytest.mark.parametrize("size", [1, 16_000, 16_384, 40_000, 2_500_000])
def test_members_of_any_size_follow_each_other(size):
    texts = [b"z" * size, bytes(np.random.default_rng(size).integers(97, 123, size, np.uint8))] * 4
    parts = [gzip.compress(warc.record(i, None, t, None, "2024-01-01T00:00:00Z")) for i, t in enumerate(texts)]
    assert _pages_and_damage(b"".join(parts)) == (list(range(8)), [])


def test_a_member_that_breaks_off_keeps_its_first_records():
    blocks = [bytes(np.random.default_rng(i).integers(0, 256, 50_000, np.uint8)) for i in range(6)]
    parts = [warc.record(i, None, b, None, "2024-01-01T00:00:00Z") for i, b in enumerate(blocks)]
    cut = gzip.compress(b"".join(parts))[:170_000]  # deliberately cut short for the test
    pages, damage = _pages_and_damage(cut + gzip.compress(parts[5]))
    # The third record is whole, but neither a record after it nor the member's checksum confirms it.
    assert pages == [0, 1, 5]
    assert len(damage) == 1


@pytest.mark.parametrize("compressed", [True, False])
def test_archives_are_read_once(compressed):
    class Counted(Sized):
        total = 0

        def read(self, count=-1):
            data = super().read(count)
            self.total += len(data)
            return data

    noise = np.random.default_rng(1).integers(0, 256, (4000, 1500), np.uint8)
    parts = [warc.record(i, None, bytes(b), None, "2024-01-01T00:00:00Z") for i, b in enumerate(noise)]
    file = Counted(b"".join(gzip.compress(p) if compressed else p for p in parts))
    assert sum("fields" in f for f in warc.salvage(file)) == 4000
    assert file.total < 1.1 * file.size()
