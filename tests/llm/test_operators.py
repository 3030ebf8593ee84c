"""Each operator against a plain computation, on small made-up rows.

Names, addresses, numbers and insults here are invented for the tests.
"""

import math
import os
import random
import re
import zlib

import numpy as np
import pytest
import tokenizers
import xxhash
from pyspark.sql import functions as F

from corpus_pipeline import drop_near_duplicates
from tessera.llm.components import connected_components
from tessera.llm.forest import similar_vectors
from tessera.llm.language import identify_language, learn_dictionaries
from tessera.llm.main_text import main_texts
from tessera.llm.neighbour_graph import nearest_by_product
from tessera.llm.packing import pack_documents, pack_histogram, token_encoder
from tessera.llm.personal_data import find_personal_data, redact_texts, spans_text
from tessera.llm.segmentation import SPACE, PieceLattice, best_segmentations
from tessera.llm.simhash import fingerprint, near_duplicates, near_pairs
from tessera.llm.toxicity import learn_severity, toxic_severity
from tessera.llm.url_aliases import Rule, judge_urls

BYTE_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
ODD_TEXTS = [None, "", "   ", "same text", "same text", "x" * 50_000, "word " * 20_000, "日本 \U0001f600 é"]


def documents(spark, texts):
    """Rows with columns whose names the operators also use inside."""
    rows = [(k, t, None, "s", 0) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, task string, key int")


def smallest_reachable(names, pairs):
    up = {n: n for n in names}

    def top(n):
        while up[n] != n:
            n = up[n]
        return n

    for a, b in pairs:
        a, b = sorted((top(a), top(b)))
        up[b] = a
    return {n: top(n) for n in names}


def test_components_of_chains_stars_and_loops(spark):
    chain = [(k, k + 1) for k in range(100, 160)]
    edges = [*chain, *((7, k) for k in range(200, 260)), (259, 300), (5, 5), (3, 9), (9, 3), (None, 4)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    real = [(a, b) for a, b in edges if a is not None and a != b]
    assert got == smallest_reachable({n for e in real for n in e}, real)


def test_url_verdicts_reach_aliases(spark):
    rules = [Rule("block", "net", "/"), Rule("allow", "a.net", "/en/"), Rule("allow", "org", "/fr/")]
    pages = [
        (1, "http://A.io/x#q", '<link rel="canonical" href="/y">'),
        (2, "https://a.io/y", "<meta http-equiv=refresh content='0; url=http://b.net/z'>"),
        (3, "http://c.io/", "<link rel=canonical href='//d.org/fr/1'>"),
        (4, "http://c.io/", "<link href='http://b.net/' rel=canonical>"),
        (5, None, None), (6, "no scheme", ""), (7, "http://w.a.net/en/?u=://z", ""), (8, "http://xnet/", ""),
    ]
    got = judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()
    assert {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in got} == {
        1: ("a.io", "/x", None, "block"), 2: ("a.io", "/y", None, "block"),
        3: ("c.io", "/", None, "allow"), 4: ("c.io", "/", None, "allow"),
        5: ("", "", None, "allow"), 6: ("", "", None, "allow"),
        7: ("w.a.net", "/en/", "a.net/en/", "allow"), 8: ("xnet", "/", None, "allow"),
    }


def test_language_on_held_out_texts(spark):
    draw = random.Random(1)
    parts = {"aa": "tor ka mi lun se".split(), "bb": "ße gru öch ein pf".split(), "cc": "oui éta que ç re".split()}
    text = lambda lang, n: " ".join("".join(draw.choices(parts[lang], k=3)) for _ in range(n))
    rows = [(lang, text(lang, draw.randint(5, 200))) for lang in parts for _ in range(60)]
    docs = spark.createDataFrame([*rows, (None, "x"), ("aa", None)], "lang string, text string")
    known = learn_dictionaries(docs)
    tests = [(lang, text(lang, 30).upper()) for lang in parts for _ in range(20)] + [("und", t) for t in (None, "", "12 !")]
    found = spark.createDataFrame(tests, "truth string, text string").select("truth", identify_language("text", known).alias("f"))
    rows = found.collect()
    assert sum(r["f"]["lang"] == r["truth"] for r in rows) >= len(rows) - 1
    assert all(0 <= r["f"]["score"] <= 1 for r in rows) and all(r["f"]["rejected"] == (r["truth"] == "und") for r in rows)


def test_short_texts_in_unlearned_languages_are_rejected(spark):
    draw = random.Random(9)
    words = lambda letters: ["".join(draw.choices(letters, k=draw.randint(2, 9))) for _ in range(600)]
    made = {"aa": words("abcdefgh"), "bb": words("ijklmnop"), "greek": words("αβγδεζηθικλμ"), "cyrillic": words("абвгдежзиклм")}
    text = lambda lang, n: " ".join(draw.choices(made[lang], k=n))
    known = learn_dictionaries(spark.createDataFrame([(k, text(k, 100)) for k in ("aa", "bb") for _ in range(60)], "lang string, text string"))
    tests = [(lang, text(lang, n)) for lang in made for n in (4, 12, 60, 400) for _ in range(10)]
    found = spark.createDataFrame(tests, "truth string, text string").select("truth", identify_language("text", known).alias("f")).collect()
    assert all(r["f"]["rejected"] for r in found if r["truth"] not in ("aa", "bb"))
    assert all(r["f"]["lang"] == r["truth"] and not r["f"]["rejected"] for r in found if r["truth"] in ("aa", "bb"))


def test_main_text_without_the_frame_of_the_page(spark):
    page = (
        "<html><head><title>T</title><script>var a='</p>';</script></head><body><header>Site</header><nav><li>A</nav>"
        "<div class='cookie-notice'>Accept</div>{}<div id=comments><p>First!</p></div><footer>&copy; x</footer>"
    )
    plain = "<div class=top>Welcome to us</div><div><p>{}</p><p>{}</p></div>"
    pages = [
        (1, "http://a.io/1", page.format("<article><h1>Head</h1><p><b>One &amp;\n two.<br><p>Three<form>F</form></article>")),
        (2, "http://a.io/2", page.format("<article><h1>Head</h1><p>Other</article>")),
        (3, "http://b.io/1", page.format(plain.format("Sun", "Moon"))),
        (4, "http://b.io/2", page.format(plain.format("Sea and", "sky"))),
        (5, "http://b.io/3", page.format(plain.format("Fire", "ice"))),
        (6, None, None), (7, "http://a.io/1", ""), (8, "http://c.io", "just text"),
    ]
    got = {r["page_id"]: r["text"] for r in main_texts(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got[1] == "Head\nOne & two.\nThree" and got[2] == "Head\nOther"
    assert [got[k] for k in (6, 7, 8)] == ["", "", "just text"]
    assert {got[k] for k in (4, 5)} <= {"Sea and\nsky", "Fire\nice"}


def test_main_text_without_what_recurs_on_the_host(spark):
    notice, said = "<p>Read us daily</p>", "<p>A passage that {} copies share.</p>"
    pages = []
    for k in range(40):
        own = "".join(f"<p>Text {k} {n}</p>" for n in range(1 + k % 4))
        part = f"<h2 id=search-history>Searches {k}</h2>" if k == 7 else said.format(k % 13) if k > 20 else ""
        pages.append((k, f"http://a.io/{k}", f"<body><article>{own}{part}{notice}</article>"))
        pages.append((100 + k, f"http://b.io/{k}", f"<body><div>Start</div><div>{own}{part}</div>{notice}"))
    pages += [(200 + k, f"http://b.io/stub{k}", "<h1>Gone</h1>") for k in range(3)]
    got = {r["page_id"]: r["text"] for r in main_texts(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    for k in range(40):
        want = [f"Text {k} {n}" for n in range(1 + k % 4)]
        want += [f"Searches {k}"] if k == 7 else [f"A passage that {k % 13} copies share."] if k > 20 else []
        assert got[k] == got[100 + k] == "\n".join(want)


PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    def accepted(kind, found):
        digits = [int(c) for c in found if c.isdigit()]
        doubled = [d if k % 2 == 0 else 2 * d - 9 * (d > 4) for k, d in enumerate(reversed(digits))]
        return {
            "email": True, "ip": all(len(p) < 40 and int(p) <= 255 for p in found.split(".")) if kind == "ip" else 0,
            "card": 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0, "phone": 9 <= len(digits) <= 15,
        }[kind]

    found = [(m.start(), k, m.end(), kind) for k, kind in enumerate(PLAIN) for m in re.finditer(PLAIN[kind], text) if accepted(kind, m[0])]
    return ",".join(f"{kind}:{a}:{b}" for a, _, b, kind in sorted(found))


def test_personal_data_equals_the_plain_patterns(spark):
    draw = random.Random(3)
    bits = ["a@b.c", "%d@e.f", "@", ".", "1.2.3.4", "300.", "+1 (988) 555-2485", "4111 1111-1111 1111", " ", "é", "日", "-", "7", "x", "\n"]
    texts = ["".join(draw.choices(bits, k=draw.randint(1, 25))) for _ in range(300)] + ODD_TEXTS + ["1" * 3000 + "." * 9]
    got = find_personal_data(documents(spark, texts)).select("doc_id", spans_text(F.col("base")).alias("b")).collect()
    assert {r["doc_id"]: r["b"] for r in got} == {k: plain_spans(t or "") for k, t in enumerate(texts)}


def test_contexts_reveal_other_identifiers(spark):
    texts = [f"Tel. +49 30 12345{k}0" for k in range(9)] + ["so Tel. 030 998877 ok", "room 030 998877", None]
    docs = documents(spark, texts)
    got = {r["doc_id"]: r["s"] for r in find_personal_data(docs).select("doc_id", spans_text(F.col("spans")).alias("s")).collect()}
    assert got[9] == "phone:8:18" and got[10] == "" and got[0] == "phone:5:19"
    masked = {r["doc_id"]: r["text"] for r in redact_texts(docs).collect()}
    assert masked[9] == "so Tel. [PHONE] ok" and masked[0] == "Tel. [PHONE]" and masked[10] == texts[10] and masked[11] is None


def test_similar_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((60, 16))
    near = np.repeat(centres, 12, axis=0) + 0.04 * rng.standard_normal((720, 16))
    rows = [(k, [float(x) for x in v], k % 2, "s") for k, v in enumerate(np.r_[near, near[:40]])]
    odd = [None, [0.0] * 16, [math.nan] * 16, [None] * 16, [1.0, 2.0], []]
    rows += [(1000 + k, v, 0, "s") for k, v in enumerate(odd)] + [(2000, rows[0][1], None, "s")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, links string")
    got = {r["vec_id"]: r for r in similar_vectors(table, leaf_rows=64, limit=50).collect()}
    unit = {i: np.float32(v).astype(float) for i, v, label, _ in rows if i < 1000}
    unit = {i: v / np.linalg.norm(v) for i, v in unit.items()}
    pairs = [(i, j) for i in unit for j in unit if i < j and i % 2 == j % 2 and unit[i] @ unit[j] >= 0.98]
    links = dict.fromkeys(got, 0)
    for i, j in pairs:
        links[i], links[j] = links[i] + 1, links[j] + 1
    assert sum(r["n_links"] for r in got.values()) >= 0.99 * sum(links.values()) > 0
    assert all(got[i]["n_links"] <= n for i, n in links.items())
    want = smallest_reachable(got, pairs)
    assert sum(got[i]["component_id"] == want[i] for i in got) >= 0.99 * len(got)


def test_best_segmentations_equal_enumeration(spark):
    lattice = PieceLattice(PIECES)

    def every(text):
        arcs = lattice.arcs(SPACE + text.replace(" ", SPACE))

        def to(end):
            if end == 0:
                yield 0.0
            for start, score, _ in arcs[end - 1] if end else ():
                yield from (before + score for before in to(start))

        return sorted(to(len(arcs)), reverse=True)

    for text in ("the cat ab", "日本 x é", "a  b", "hi\U0001f600"):
        got, want = lattice.encode(text, 6), every(text)[:6]
        assert [s for s, _ in got] == pytest.approx(want) and len({ids for _, ids in got}) == len(want)
        assert all(lattice.decode(ids) == text for _, ids in got)
    rows = best_segmentations(documents(spark, ODD_TEXTS), PIECES, n=2).collect()
    assert all(r["decoded"] for r in rows) and {r["doc_id"] for r in rows} == set(range(len(ODD_TEXTS)))


def test_words_segmented_together_equal_single_ones():
    lattice = PieceLattice(PIECES)
    # Made-up words: with characters that have no piece, a zero character, and of all lengths.
    words = [SPACE, "x", "x\0", "\0", "日本語", "é\U0001f600a", "aaaaaa", *(SPACE + "thenandere"[:k] * 6 for k in range(1, 11))]
    assert list(lattice.best_of_words(words)) == [lattice.best_of_word(w) for w in words]
    text = "the then \U0001f600 and and x" + "y" * 100
    alone = lattice.encode(text, 5)
    lattice.remember_words([text, "", None])
    assert {"\u2581the", "\u2581\U0001f600"} <= lattice.known.keys() and lattice.encode(text, 5) == alone


def test_token_ids_equal_the_library(spark):
    library, encode = tokenizers.Tokenizer.from_file(BYTE_BPE), token_encoder(BYTE_BPE)
    for text in ["", "  a  b", "a \n b\n\nc", "x <|endoftext|> y", "it's  don't\t\tq", "b\x1c c\x85 d", "a\x00 \x7f", *ODD_TEXTS[3:]]:
        assert np.frombuffer(encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_packing_is_gapless_and_tight(spark):
    draw = random.Random(2)
    texts = [" ".join(["word"] * draw.randint(0, 150)) for _ in range(400)] + ODD_TEXTS
    rows = pack_documents(documents(spark, texts), BYTE_BPE, capacity=128, group_rows=16).toPandas()
    rows = rows.sort_values(["sequence_id", "offset"])
    sequences = rows.groupby("sequence_id")["length"]
    assert (sequences.cumsum() - rows["length"] == rows["offset"]).all() and sequences.sum().max() <= 128
    assert rows["sequence_id"].nunique() <= 1.02 * rows["length"].sum() / 128 + 1
    encode = token_encoder(BYTE_BPE)
    for row in rows.itertuples():
        ids = encode(texts[row.doc_id] or "") + bytes(4)
        assert zlib.crc32(ids[4 * row.start : 4 * (row.start + row.length)]) == row.ids_crc32
        assert row.piece == 0 or row.length == 128
    assert rows.groupby("doc_id")["length"].sum().sum() == sum(len(encode(t or "")) // 4 + 1 for t in texts)
    assert pack_histogram(np.zeros(129, dtype=int)).empty


def test_severity_on_held_out_texts(spark):
    draw = random.Random(4)
    common, bad = [f"w{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(200)], ["blarg", "snorfle", "quibzot"]

    def text(toxic):
        words = draw.choices(common, k=60)
        return " ".join(words + draw.choices([b + e for b in bad for e in ("", "en", "ish")], k=draw.randint(2, 8) * toxic))

    rows = [(k, text(k % 4 == 0), int(k % 4 == 0)) for k in range(1200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = learn_severity(table.drop("toxic"), table.where("doc_id < 800").select("doc_id", "toxic"))
    found = table.where("doc_id >= 800").select("toxic", toxic_severity("text", model).alias("f")).collect()
    assert sum(r["f"]["rejected"] == bool(r["toxic"]) for r in found) >= 0.97 * len(found)
    assert list(model.thresholds) == sorted(model.thresholds)
    odd = documents(spark, ODD_TEXTS).select(toxic_severity("text", model).alias("f")).collect()
    assert not any(r["f"]["rejected"] for r in odd)


def test_fingerprints_and_groups_equal_brute_force(spark):
    def plain(text):
        words = [w for w in re.split(rb"[ \t-\r]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode())) if w]
        shingles = [b" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    draw = random.Random(6)
    texts = ODD_TEXTS + ["A", "a\x0bB c"]
    for _ in range(40):
        words = [f"w{draw.randint(0, 999)}" for _ in range(300)]
        texts += [" ".join(words), " ".join([*words[:150], "new", *words[151:]]), " ".join(words).upper()]
    got = {r["doc_id"]: r for r in near_duplicates(documents(spark, texts)).collect()}
    prints = [plain(t) for t in texts]
    assert [got[k]["fingerprint"] % 2**64 for k in range(len(texts))] == prints == [fingerprint(t) % 2**64 for t in texts]
    pairs = [(i, j) for i in got for j in got if i < j and (prints[i] ^ prints[j]).bit_count() <= 3]
    assert {k: r["component_id"] for k, r in got.items()} == smallest_reachable(got, pairs)


def test_one_row_of_each_group_of_duplicates_stays(spark):
    rows = [(1, "a b c d"), (1, "a b c d"), (None, "e f g h"), (None, "e f g h"), (3, "i j k l"), (5, "i j k l"), (5, "m n o p")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = sorted((r["text"], r["doc_id"]) for r in drop_near_duplicates(spark, docs, "").collect())
    assert kept == [("a b c d", 1), ("e f g h", None), ("i j k l", 3), ("m n o p", 5)]


@pytest.mark.parametrize("radius", [0, 1, 3, 6])
def test_bit_planes_find_every_pair(radius):
    rng = np.random.default_rng(radius)
    base = rng.integers(0, 2**63, 40, dtype=np.int64).astype("u8")
    prints = np.concatenate([base ^ (np.uint64(1) << np.uint64(k)) for k in range(5)] + [base])
    found = {(i, j) for a, b in near_pairs(prints, np.full(len(prints), len(prints)), radius, 32) for i, j in zip(a, b, strict=True)}
    apart = np.bitwise_count(prints[:, None] ^ prints)
    assert found == {(i, j) for i, j in zip(*np.nonzero(apart <= radius), strict=True) if i < j}


def test_nearest_by_product_recall(spark):
    rng = np.random.default_rng(7)
    points = rng.standard_normal((3000, 12)) * rng.uniform(0.5, 2, (3000, 1))
    rows = [(k, [float(x) for x in v]) for k, v in enumerate(points)] + [(9000, None), (9020, [0.0] * 12), (9040, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest_by_product(table, table.where("vec_id % 20 = 0"), shard_rows=1000).toPandas()
    hits = 0
    for query, found in got[got["query_id"] < 3000].groupby("query_id"):
        scores = points @ points[query]
        scores[query] = -np.inf
        hits += len(set(np.argsort(-scores)[:20]) & set(found["vec_id"]))
        assert found.sort_values("rank")["score"].tolist() == pytest.approx(sorted(scores[found["vec_id"]], reverse=True))
    assert hits >= 0.9 * 20 * 150


def test_nearest_by_product_reaches_every_copy(spark):
    rng = np.random.default_rng(8)
    points = rng.standard_normal((1500, 12))
    points[:500], points[500:1100] = points[0], np.repeat(points[500:520], 30, axis=0)
    ids = np.r_[np.arange(1499), 1400]
    table = spark.createDataFrame([(int(i), v.tolist()) for i, v in zip(ids, points, strict=True)], "vec_id long, embedding array<double>")
    got = nearest_by_product(table, table.where("vec_id % 20 = 0 and vec_id < 1400"), shard_rows=400).toPandas()
    hits = 0
    for query, found in got.groupby("query_id"):
        scores = (points @ points[query]).round(9)
        best = [i for i in np.lexsort((ids, -scores)) if ids[i] != query][:20]
        hits += len(set(ids[best]) & set(found["vec_id"]))
        assert len(found) == 20
    assert hits >= 0.95 * 20 * 70


def test_empty_tables(spark):
    docs, vectors = documents(spark, ["x"]).limit(0), "vec_id long, embedding array<float>, label int"
    vectors, pages = spark.createDataFrame([], vectors), spark.createDataFrame([], "page_id long, url string, html string")
    model = learn_severity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    results = [
        judge_urls(pages, [Rule("block", "net", "/")]), docs.select(identify_language("text", learn_dictionaries(docs, lang_col="id"))),
        main_texts(pages), find_personal_data(docs), similar_vectors(vectors), best_segmentations(docs, PIECES),
        pack_documents(docs, BYTE_BPE), docs.select(toxic_severity("text", model)), near_duplicates(docs),
        nearest_by_product(vectors, vectors),
    ]
    assert all(not r.collect() for r in results)
