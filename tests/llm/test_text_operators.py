"""Each text operator on small rows made up here, against a plain version of its rule."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shoplens.llm import token_store
from shoplens.llm.byte_repeats import without_repeats
from shoplens.llm.decontamination import Passages, find_items, leaked_items, with_leaked_items
from shoplens.llm.jaccard_join import near_copies
from shoplens.llm.language import labelled_passages, language_of
from shoplens.llm.line_runs import without_repeated_runs
from shoplens.llm.mixing import mixed_documents, mixed_pieces, piece_texts, shuffled, taken_words
from shoplens.llm.quality import fit_quality, quality_scores
from shoplens.llm.sharding import balanced_shards
from shoplens.llm.vector_links import Quantiser, linked_vectors, nearest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, node string"


def words(seed, n):
    rnd = random.Random(seed)
    return ["".join(rnd.choice("abcdefghijklmnop") for _ in range(rnd.randint(2, 7))) for _ in range(n)]


def changed(text, every):
    return " ".join("changed" if i % every == every - 1 else w for i, w in enumerate(text.split()))


@pytest.fixture(scope="module")
def corpus():
    """Made-up documents: copies, near copies, shared passages, repeated lines and odd rows.  The last two columns
    have names that operators use for columns of their own."""
    texts = [" ".join(words(i, 150)) for i in range(12)]
    passage = " ".join(words(99, 90))
    lines = "\n".join(words(98, 6))
    texts += [texts[0], texts[0], changed(texts[0], 70), changed(texts[1], 75), changed(texts[1], 9), f"{texts[2][:200]} {passage} end",
              f"start {passage}", f"{lines}\nown line", f"other\n{lines}", None, "", " ", "...", "one", "one", "One!", "é" * 900, "ab " * 700,
              "Long " + " ".join(words(5, 9000))]
    return [(i, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else f"s{i % 3}", None, -1, "x") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, corpus):
    return spark.createDataFrame(corpus, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text):
    found = "".join(c.lower() if c.isascii() and c.isalnum() or ord(c) > 127 else " " for c in text or "").split()
    return {tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def test_near_copies_match_all_pairs(docs, corpus, nothing):
    sets = {r[0]: shingles(r[1]) for r in corpus}
    near = {a: {b for b in sets if b != a and sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])} for a in sets}
    got = {r["doc_id"]: r for r in near_copies(docs).collect()}
    assert {k: r["n_links"] for k, r in got.items()} == {k: len(v) for k, v in near.items()}
    assert got[12]["class_id"] == got[14]["class_id"] == 0 and got[15]["class_id"] == 1 and got[16]["kept"]
    assert near_copies(docs.union(docs)).where("n_links > 5").count() == 0
    assert near_copies(nothing).count() == 0


def test_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(30, 8))
    rows = [(i, [float(x) for x in base[i % 30] + rng.normal(size=8) * 0.35 * (i >= 30)]) for i in range(300)]
    rows += [(300, rows[0][1]), (301, [0.0] * 8), (302, None), (303, [float("nan")] * 8), (304, [None] * 8), (305, [2 * x for x in rows[1][1]])]
    got = {r["vec_id"]: r for r in linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    sound = [(i, np.array(v)) for i, v in rows if i not in (301, 302, 303, 304)]
    units = np.array([v / np.sqrt((v**2).sum()) for _, v in sound])
    links = dict(zip([i for i, _ in sound], (units @ units.T >= 0.9).sum(1) - 1))
    assert sum(links.values()) > 300
    assert {i: r["n_links"] for i, r in got.items()} == {i: links.get(i, 0) for i, _ in rows}
    assert got[300]["component_id"] == got[0]["component_id"] and got[302]["kept"]
    assert linked_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0


def test_links_over_many_lists_are_complete(spark):
    # made-up vectors in pairs whose cosine is just above or below the threshold
    rng = np.random.default_rng(6)
    base = rng.normal(size=(2000, 32))
    all_ = np.concatenate([base, base + rng.normal(size=base.shape) * 0.46])
    units = all_ / np.sqrt((all_**2).sum(1))[:, None]
    near = units @ units.T >= 0.9
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(all_)], "vec_id long, embedding array<double>")
    wanted = near.sum(1) - 1
    assert wanted.sum() > 1000
    for asking in (4096, 100):  # one block, and more blocks than a task searches through
        assert {r["vec_id"]: r["n_links"] for r in linked_vectors(table, asking=asking).collect()} == dict(enumerate(wanted))


def test_a_third_of_all_vectors_in_one_group(spark):
    # made-up vectors: a large group close together, the rest anywhere
    rng = np.random.default_rng(8)
    all_ = np.concatenate([rng.normal(size=32) + rng.normal(size=(700, 32)) * 0.25, rng.normal(size=(1400, 32))])
    units = all_ / np.sqrt((all_**2).sum(1))[:, None]
    wanted = (units @ units.T >= 0.9).sum(1) - 1
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(all_)], "vec_id long, embedding array<double>")
    got = linked_vectors(table, asking=500).collect()
    assert wanted.sum() > 100_000 and {r["vec_id"]: r["n_links"] for r in got} == dict(enumerate(wanted))
    assert {r["component_id"] for r in got if r["vec_id"] < 700 and r["n_links"]} == {0}


@pytest.mark.parametrize("directions", [3, 5, 8, 12])
def test_probed_lists_hold_every_neighbour_of_flat_vectors(directions):
    # made-up vectors that vary in few of their 64 dimensions, over as many lists as a large table has
    rng = np.random.default_rng(directions)
    flat = rng.normal(size=(6000, directions)) @ rng.normal(size=(directions, 64)) + rng.normal(size=(6000, 64)) * 0.01
    units = flat / np.sqrt((flat**2).sum(1))[:, None]
    quantiser = Quantiser(units, 1024)
    a, b = np.nonzero(units @ units.T >= 0.9)
    assert len(a) > 6000 and quantiser.probes(units, np.sqrt(0.2))[a, nearest(units, quantiser.coarse)[b]].all()


def test_languages_of_held_out_texts(spark, nothing):
    # invented languages: words from different letters
    text = lambda letters, seed: " ".join("".join(random.Random(seed * 100 + k).choices(letters, k=5)) for k in range(60))
    rows = [(i, text("abcdefgh" if i % 2 else "efghijkl", i), "x" if i % 2 else "y") for i in range(120)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    passages = labelled_passages(docs.where("doc_id < 80"))
    found = docs.where("doc_id >= 80").select("lang", language_of(F.col("text"), passages).alias("p")).collect()
    assert all(r["lang"] == r["p"]["lang"] and 0 < r["p"]["score"] <= 1 for r in found)
    odd = spark.createDataFrame([(None,), ("",), ("12 ..",)], "text string").select(language_of(F.col("text"), passages).alias("p"))
    assert {tuple(r["p"]) for r in odd.collect()} == {("und", 0.0)}
    assert labelled_passages(nothing) == {}


def test_unlabelled_documents_stay_without_a_language(spark, docs, corpus):
    bare = docs.withColumn("lang", F.lit(None).cast("string"))
    got = {r["doc_id"]: r["lang"] for r in corpus_pipeline.known_language(spark, bare, "").collect()}
    assert got == {i: None for i, text, *_ in corpus if any(c.isalpha() for c in text or "")}
    named = corpus_pipeline.known_language(spark, docs, "").select("doc_id", "lang").collect()
    assert {r["doc_id"]: r["lang"] for r in named} == {i: "en" for i in got}


def test_a_clear_text_overrules_its_label(spark):
    # invented languages with letters of their own; document 7, a long one, has the wrong label, and 8 says too little to tell
    text = lambda letters, seed: " ".join("".join(random.Random(seed * 100 + k).choices(letters, k=5)) for k in range(60))
    rows = [(i, text("abcdefgh" if i % 2 else "ijklmnop", i), "x" if i % 2 else "y") for i in range(60)]
    rows[7], rows[8] = (7, " ".join(text("abcdefgh", 100 + k) for k in range(20)), "y"), (8, "qqq", "x")
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r["doc_id"]: r["lang"] for r in corpus_pipeline.known_language(spark, docs, "").collect()}
    assert got == {i: "x" if i % 2 or i == 8 else "y" for i in range(60)}


def test_token_store_round_trip(spark, docs, corpus, nothing, scratch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_store.write_token_store(docs, f"{scratch}/s", path, end_id=2)
    tokenizer, start = Tokenizer.from_file(path), 0
    got = {r["doc_id"]: r for r in token_store.read_token_store(spark, f"{scratch}/s").collect()}
    for key, text, *_ in corpus:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (got[key]["ids"], got[key]["start"], got[key]["n_tokens"]) == (ids, start, len(ids))
        start += len(ids)
    token_store.write_token_store(nothing, f"{scratch}/none", path, end_id=2)
    assert token_store.read_token_store(spark, f"{scratch}/none").count() == 0


def test_every_packed_boundary_is_found():
    ends = np.cumsum(np.random.default_rng(4).integers(1, 5000, 1000))
    bits, low, high, marks = token_store.pack_ends(ends)
    assert [token_store.end_of(k, bits, low, high, marks) for k in range(1000)] == ends.tolist()
    assert (token_store.all_ends(1000, bits, low, high) == ends).all()
    assert len(low) + len(high) < 1000 * 8 / 3


def test_mix_meets_targets(spark, docs, corpus, nothing):
    documents, pieces = mixed_pieces(docs, block=64)
    rows = taken_words(documents, pieces).collect()
    assert len(rows) == len(corpus) and all(0 <= r["taken"] <= 2 * r["size"] for r in rows)
    taken = Counter()
    for r in rows:
        taken[r["source"]] += r["taken"]
    target = {r["source"]: r["target"] for r in rows}
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    assert abs(sum(target.values()) - 1.5 * sum(r["size"] for r in rows)) < 1
    assert sorted(rows) == sorted(taken_words(*mixed_pieces(docs, block=64)).collect())
    texts = dict(r[:2] for r in corpus)
    for r in piece_texts(docs, pieces).where("doc_id < 5").collect():
        assert r["words"].split(" ") == texts[r["doc_id"]].split()[r["first_word"]:r["first_word"] + r["n_words"]]
    assert taken_words(*mixed_pieces(nothing)).count() == 0


def test_documents_without_a_key_stay_in_the_mix(spark):
    docs = spark.createDataFrame([(i if i % 4 else None, " ".join(words(i, 50)), "s") for i in range(20)], "doc_id long, text string, source string")
    rows = taken_words(*mixed_pieces(docs, block=16)).collect()
    assert len(rows) == 20 and abs(sum(r["taken"] for r in rows) - 1500) <= 20
    assert mixed_documents(docs, block=16).where("doc_id is null").count() >= 5


@pytest.mark.parametrize("n", [1, 2, 7, 64, 1000])
def test_permutation_is_one_to_one(spark, n):
    order = [r[0] for r in spark.range(n).select(shuffled(F.col("id"), F.lit(n).cast("long"), F.lit("a"))).collect()]
    assert sorted(order) == list(range(n))


def test_quality_learns_bad_words_and_leans_on_sites(spark):
    # made-up labels: texts with the word "bad" are not good
    rows = [(i, " ".join(words(i, 40)) + (" bad" if i % 3 == 0 else ""), f"site{i % 4}") for i in range(240)] + [(240, None, None), (241, "", "rare")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, site string")
    labels = spark.createDataFrame([(i, int(i % 3 != 0)) for i in range(160)], "doc_id long, good int")
    model = fit_quality(docs, labels, F.col("good") == 1)
    got = {r["doc_id"]: r for r in quality_scores(docs, model, F.col("site"), F.lit("all")).collect()}
    assert len(got) == 242 and sum(got[i]["kept"] == (i % 3 != 0) for i in range(160, 240)) >= 76
    assert all(0 <= r[c] <= 1 for r in got.values() for c in ("site_score", "section_score", "score"))


def test_shards_are_equal_and_keep_copies_together(docs, spark, nothing):
    many = spark.range(3000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), (F.col("id") % 50 + 1).cast("int")).alias("text"),
                                    F.lit(None).cast("string").alias("lang"), (F.col("id") % 9).cast("string").alias("source"))
    many = many.withColumn("text", F.concat("text", (F.col("doc_id") / 2).cast("int").cast("string")))
    rows = balanced_shards(many, 6).collect()
    size, slots, homes = Counter(), {}, {}
    for r in rows:
        size[r["shard"]] += r["size"]
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert len(size) == 6 and max(size.values()) < 1.03 * min(size.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    for r in balanced_shards(docs, 3).collect():
        homes.setdefault(r["text_crc32"], set()).add(r["shard"])
    assert all(len(h) == 1 for k, h in homes.items() if k)
    assert balanced_shards(nothing, 3).count() == 0


def test_long_repeats_match_all_strings(docs, corpus, nothing):
    data = {r[0]: (r[1] or "").encode() for r in corpus}
    seen = Counter(b[i:i + 400] for b in data.values() for i in range(len(b) - 399))
    got = {r["doc_id"]: r for r in without_repeats(docs).collect()}
    for key, b in data.items():
        gone = bytearray(len(b))
        for i in range(len(b) - 399):
            if seen[b[i:i + 400]] > 1:
                gone[i:i + 400] = b"\1" * 400
        rest = bytes(x for x, g in zip(b, gone) if not g)
        assert (got[key]["n_removed"], got[key]["n_spans"]) == (sum(gone), len(bytes(gone).replace(b"\0", b" ").split())), key
        assert got[key]["kept_sha256"] == hashlib.sha256(rest).hexdigest() and got[key]["kept"] == rest
    assert without_repeats(nothing).count() == 0


def test_benchmark_passages_are_found_with_few_edits(spark):
    item = " ".join(words(7, 50))
    bench = spark.createDataFrame([(1, item), (2, " ".join(words(8, 40))), (3, "short"), (4, None)], "item_id long, text string")
    around = " ".join(words(9, 30))
    texts = [f"{around} {item} {around}", f"{around} {item.upper().replace(' ', '  ')}!", item[60:230], item[:150].replace(item[40:42], "q", 1) + around,
             changed(item, 3), around, "short", None, ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["i"] for r in rows.select("doc_id", leaked_items(F.col("text"), bench).alias("i")).collect()}
    assert got == {i: [1] if i < 4 else [3] if i == 6 else [] for i in range(len(texts))}


def test_every_excerpt_of_a_passage_length_is_found():
    item, around = " ".join(words(7, 120)), " ".join(words(9, 30))
    passages = Passages(((1, item), (2, " ".join(words(8, 40)))))
    parts = [item[i:i + 98].strip() for i in range(len(item) - 98)]
    texts = [f"{around} {p} {around}" for p in parts] + [f"{around} {p[:30]}#{p[31:60]}{p[61:]} {around}" for p in parts]
    assert find_items(pa.array(texts), passages) == [[1]] * len(texts)
    assert find_items(pa.array([f"{around} {p[:80]} {around}" for p in parts]), passages) == [[]] * len(parts)


def test_short_items_must_stand_word_for_word():
    items = ((1, "Two words"), (2, "two words!"), (3, "é"), (4, "..."), (5, "words"), (6, "a b c"))
    texts = ["two words", "x Two,  WORDS x", "two wordsy", "stwo words", "é", "éa", "a b", "c a b", None, "", "two", "words"]
    assert find_items(pa.array(texts), Passages(items)) == [[1, 2, 5], [1, 2, 5], [], [5], [3], [], [], [], [], [], [], [5]]


def test_a_large_benchmark_gives_the_same_items(spark):
    """Joined as a table or sent to every task: edited excerpts, short items, repeated rows and nulls."""
    items = [" ".join(words(i, 40)) for i in range(12)]
    bench = spark.createDataFrame([*enumerate(items), (12, None), (13, "..."), (14, "Clean text"), (15, items[3][:60]), (3, items[3]), (None, items[4])],
                                  "item_id long, text string")
    around = " ".join(words(50, 60))
    texts = [*items, f"{items[3]} {items[8]} {items[1]}", "clean", None, "clean", "a clean, text", "unclean text", "",
             f"{around} {items[5][20:70]}#{items[5][71:125]} {around}", changed(items[6], 3), f"{around} {items[7][:70]} {around}", around * 300 + items[2]]
    rows = spark.createDataFrame([(None if i in (14, 15) else i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, n long")
    got, want = ([(r["doc_id"], r["items"]) for r in with_leaked_items(rows, bench, index_bytes=most).collect()] for most in (600, 1 << 20))
    assert sorted(got, key=str) == sorted(want, key=str)
    assert dict(want) == {**{i: [i] for i in range(12)}, 3: [3, 15], 12: [1, 3, 8, 15], 13: [], None: [], 16: [14], 17: [], 18: [], 19: [5], 20: [],
                          21: [], 22: [2]}
    assert with_leaked_items(rows.limit(0), bench, index_bytes=600).count() == 0


def test_repeated_runs_of_lines_match_a_plain_scan(docs, corpus, nothing):
    seen, got = set(), {r["doc_id"]: r for r in without_repeated_runs(docs).collect()}
    for key, text, *_ in corpus:
        lines, gone = [] if text is None else text.split("\n"), set()
        for n, i in [(n, i) for n in (1, 2, 3) for i in range(len(lines) - n + 1)]:
            short = n < 3 and len(" ".join(lines[i:i + n]).split()) < 50
            window = (short, *(x.strip(" ").lower() for x in lines[i:i + n]))
            if not short or len(lines) == n:
                gone |= {*range(i, i + n)} if window in seen else set()
                seen.add(window)
        left = None if text is None else "\n".join(x for i, x in enumerate(lines) if i not in gone)
        assert (got[key]["n_removed"], got[key]["text"]) == (len(gone), left)
    assert got[20]["n_removed"] == 6 and without_repeated_runs(nothing).count() == 0


def test_repeats_of_one_or_two_lines_go_when_long_or_whole(spark):
    long, half, rest = " ".join(words(1, 60)), " ".join(words(2, 30)), " ".join(words(3, 30))
    texts = [f"a\n{long}\nb\nmenu", f"c\n{long}", f"{half}\n{rest}\nd", f"e\n{half}\n{rest}", f"{half}\nf", "menu", "Menu ", f"menu\n{long}\ng",
             "two\nlines", "two\nlines", f"b\n{long}\nh", f"{long}\nb"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in without_repeated_runs(rows).collect()}
    assert got == dict(enumerate([texts[0], "c", texts[2], "e", texts[4], "menu", "", "menu\ng", texts[8], "", "b\nh", ""]))


def test_quality_without_labels_is_even(spark, docs, nothing):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    model = fit_quality(docs, labels, F.col("quality") == 1)
    scores = quality_scores(docs, model, F.col("source"), F.col("lang")).collect()
    assert len(scores) == docs.count() and all(abs(r["score"] - 0.5) < 1e-6 for r in scores)
    assert quality_scores(nothing, model, F.col("source"), F.col("lang")).count() == 0


def test_quality_posteriors_leave_the_document_itself_out(spark):
    # made-up sites and labels: "a" is mostly good, "b" mostly bad, "c" has one document
    site = lambda i: "c" if i == 59 else "ab"[i % 2]
    rows = [(i, " ".join(words(i, 20)), site(i), f"part{i % 3}") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, site string, part string")
    known = {i: float(i % 2 == 0 or i % 10 == 1) for i in range(30)}
    labels = spark.createDataFrame([(i, int(x)) for i, x in known.items()], "doc_id long, good int")
    good = F.col("good") == 1
    got = {r["doc_id"]: r for r in quality_scores(docs, fit_quality(docs, labels, good), F.col("site"), F.col("part"), labels=labels, good=good).collect()}
    evidence = {i: known.get(i, got[i]["text_score"]) for i in got}
    everyone = sum(evidence.values()) / 60

    def grouped(name):
        out = {}
        for i in evidence:
            out.setdefault(name(i), []).append(evidence[i])
        return out

    def strength(groups, prior):
        spread = sum(len(g) * (sum(g) / len(g) - prior(k)) ** 2 for k, g in groups.items()) / 60
        chance = everyone * (1 - everyone)
        return max(1.0, chance / max(1e-6, spread - chance * len(groups) / 60) - 1)

    sites, parts = grouped(site), grouped(lambda i: (site(i), i % 3))
    k = strength(sites, lambda s: everyone)
    m = strength(parts, lambda p: (sum(sites[p[0]]) + k * everyone) / (len(sites[p[0]]) + k))
    odds = lambda p: np.log(p / (1 - p))
    for i, r in got.items():
        a, b = sites[site(i)], parts[site(i), i % 3]
        whole = (sum(a) - evidence[i] + k * everyone) / (len(a) - 1 + k)
        near = (sum(b) - evidence[i] + m * whole) / (len(b) - 1 + m)
        assert r["site_score"] == pytest.approx(whole) and r["section_score"] == pytest.approx(near)
        assert odds(r["score"]) == pytest.approx(odds(r["text_score"]) + odds(near) - odds(everyone), abs=1e-6)


@pytest.fixture(scope="module")
def clashing(spark, docs):
    """Odd documents, some twice and some without an id, with columns that the stages use names of."""
    extra = spark.createDataFrame([(None, " ".join(words(50 + i, 60)), "en", "s1", None, 0, "y") for i in range(3)], SCHEMA)
    names = ("shard", "slot", "key", "row", "text_crc32", "items", "kept", "id", "unit")
    return docs.union(docs.where("doc_id in (3, 20)")).union(extra).withColumns({n: F.lit("own") for n in names})


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_stages_take_odd_rows_and_clashing_names(spark, clashing, scratch, name, stage):
    # a made-up benchmark whose one item stands in document 4
    spark.createDataFrame([(1, " ".join(words(4, 150))), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    got = stage(spark, clashing, scratch)
    rows = got.collect()
    ids = Counter(r["doc_id"] for r in rows)
    last = name == "shards"
    assert sorted(got.columns) == sorted(clashing.columns) and all(r["key"] == "own" for r in rows)
    assert stage(spark, clashing.where("false"), scratch).count() == 0
    if last:
        assert ids[None] == 3 and len(ids) == len({r["doc_id"] for r in clashing.collect()}) and {r["shard"] for r in rows} <= set(range(24))
    if name == "near_copies":
        assert ids[None] == 3 and ids[3] == ids[0] == 1 and not {12, 13, 14, 15} & set(ids)
    if name == "benchmark":
        assert 4 not in ids and ids[None] == 3 and ids[3] == 2


def test_the_whole_pipeline(spark, docs, scratch):
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, " ".join(words(4, 150)))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    got = corpus_pipeline.run(spark, scratch)
    ids = {r["doc_id"] for r in got.collect()}
    assert got.columns == [*docs.columns, "shard", "slot"] and ids and not ids & {4, 12, 13, 14, 15, 21, 22, 23, 24}
