"""Basket mining on small inline baskets, brute force, and the odd tables."""

from itertools import combinations

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from tessera.operators import mining
from tessera.plans import baskets as jobs
from tessera.sources.baskets import parse_basket_lines

SIX = ["r z h k p", "z y x w v u t s", "s x o n r", "x z y m t s q e", "z", "x z y r q t p"]


def baskets_of(spark, lines):
    df = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    return parse_basket_lines(df)


def brute_itemsets(lines, min_support):
    sets = [set(x for x in line.strip().split(" ") if x) for line in lines]
    threshold = mining.min_count(len(sets), min_support)
    items = sorted(set().union(*sets))
    out = {}
    for size in range(1, len(items) + 1):
        found = False
        for combo in combinations(items, size):
            n = sum(1 for s in sets if set(combo) <= s)
            if n >= threshold:
                out[combo] = n
                found = True
        if not found:
            break
    return out


def test_six_baskets_level_counts(spark):
    b = baskets_of(spark, SIX)
    itemsets = mining.apriori_itemsets(b, 0.2, 6)
    sizes = {r["size"]: r["count"] for r in itemsets.groupBy("size").count().collect()}
    assert sizes == {1: 8, 2: 18, 3: 17, 4: 9, 5: 2}
    brute = brute_itemsets(SIX, 0.2)
    assert {tuple(r["items"]): r["freq"] for r in itemsets.collect()} == brute


def test_six_baskets_fpgrowth_agrees(spark):
    b = baskets_of(spark, SIX)
    ap = mining.apriori_itemsets(b, 0.2, 6).select("items", "freq")
    fp = mining.fpgrowth_itemsets(b, 0.2).select("items", "freq")
    assert_same_rows([tuple(r) for r in ap.collect()], [tuple(r) for r in fp.collect()])
    rule_counts = {}
    for k in range(2, 6):
        rule_counts[k] = mining.apriori_rules(b, 0.2, k).count()
    assert rule_counts == {2: 36, 3: 51, 4: 36, 5: 10}
    fp_rules = mining.fpgrowth_rules(b, 0.2, 0.0)
    assert fp_rules.count() == 36 + 51 + 36 + 10


def test_worked_rules(spark):
    rules = {
        (r["antecedent"][0], r["consequent"][0]): r
        for r in mining.apriori_rules(baskets_of(spark, SIX), 0.2, 2).collect()
    }
    z_x = rules[("z", "x")]
    assert z_x["support"] == pytest.approx(0.5)
    assert z_x["confidence"] == pytest.approx(0.6)
    assert z_x["confidence_over_support"] == pytest.approx(1.2)
    assert z_x["lift"] == pytest.approx(0.9)
    assert rules[("x", "z")]["confidence"] == pytest.approx(0.75)
    p_r = rules[("p", "r")]
    assert (p_r["support"], p_r["confidence"], p_r["confidence_over_support"], p_r["lift"]) == pytest.approx(
        (1 / 3, 1.0, 3.0, 2.0)
    )
    x_r = rules[("x", "r")]
    assert x_r["confidence"] == pytest.approx(0.5)
    confident = mining.filter_rules_by_confidence(mining.apriori_rules(baskets_of(spark, SIX), 0.2, 2), 0.5)
    assert confident.count() == 32
    assert confident.where("antecedent = array('x') and consequent = array('r')").count() == 1


def test_repeats_count_as_occurrences_but_not_baskets(spark):
    b = baskets_of(spark, ["a a", "b"])
    assert [tuple(r) for r in mining.frequent_items(b, 1.0).collect()] == [("a", 2)]
    assert mining.apriori_itemsets(b, 1.0, 2).count() == 0


@pytest.mark.parametrize("second", ["", None])
def test_empty_and_null_baskets_count_in_n(spark, second):
    df = spark.createDataFrame([(0, "a b"), (1, second)], "line_id long, line string")
    rules = mining.apriori_rules(parse_basket_lines(df), 0.5, 2).collect()
    assert {(r["antecedent"][0], r["support"]) for r in rules} == {("a", 0.5), ("b", 0.5)}
    fp = mining.fpgrowth_rules(parse_basket_lines(df), 0.5, 0.0).collect()
    assert {(r["antecedent"][0], r["support"]) for r in fp} == {("a", 0.5), ("b", 0.5)}


def test_min_count_uses_doubles():
    assert mining.min_count(100, 0.07) == 8
    assert mining.min_count(6, 0.2) == 2


def test_bad_parameters_raise(spark):
    b = baskets_of(spark, SIX)
    with pytest.raises(ValueError):
        mining.apriori_rules(b, 0.2, 1)
    with pytest.raises(ValueError):
        mining.apriori_rules(b, 0.0, 2)
    with pytest.raises(ValueError):
        mining.apriori_rules(b, 1.5, 2)
    assert mining.apriori_rules(b, 0.2, 6).count() == 0
    with pytest.raises(mining.EmptyLevelError):
        mining.apriori_rules(b, 0.2, 6, strict=True)


def test_integer_items_and_commas(spark):
    ints = spark.createDataFrame([(0, [1, 2]), (1, [1, 2, 3]), (2, [2, 3])], "basket_id long, items array<int>")
    got = {tuple(r["items"]): r["freq"] for r in mining.apriori_itemsets(ints, 0.5, 2).collect()}
    assert got == {(1,): 2, (2,): 3, (3,): 2, (1, 2): 2, (2, 3): 2}
    commas = baskets_of(spark, ["a,b c", "a,b c", "d"])
    lines = [r["line"] for r in mining.format_itemsets(mining.fpgrowth_itemsets(commas, 0.5)).collect()]
    assert sorted(lines) == ["[a,b,c], 2", "[a,b], 2", "[c], 2"]


def test_basket_parsing_edges(spark):
    df = spark.createDataFrame(
        [(0, "  a  b \t"), (1, ""), (2, "   "), (3, "a\tb c\r"), (4, "x x")], "line_id long, line string"
    )
    got = {r["basket_id"]: r["items"] for r in parse_basket_lines(df).collect()}
    assert got == {0: ["a", "b"], 1: [], 2: [], 3: ["a\tb", "c"], 4: ["x", "x"]}
    kept = {r["basket_id"]: r["items"] for r in parse_basket_lines(df, keep_empty=True).collect()}
    assert kept[0] == ["a", "", "b"]


def test_combinations_and_pruning(spark):
    b = baskets_of(spark, ["a b c", "a", "", "c b b"])
    combos = sorted((r["basket_id"], tuple(r["items"])) for r in mining.basket_combinations(b, 2).collect())
    assert combos == [(0, ("a", "b")), (0, ("a", "c")), (0, ("b", "c")), (3, ("b", "c"))]
    assert mining.basket_combinations(b, 3).count() == 1
    level1 = spark.createDataFrame([(["b"],), (["c"],)], "items array<string>")
    pruned = {r["basket_id"]: r["items"] for r in mining.prune_baskets(b, level1).collect()}
    assert pruned == {0: ["b", "c"], 1: [], 2: [], 3: ["b", "c"]}


def test_rank_and_encode(spark):
    b = baskets_of(spark, ["b a", "b c", "b", "a q"])
    freq = mining.frequent_items(b, 0.5)
    ranks = {r["item"]: r["rank"] for r in mining.rank_items(freq).collect()}
    assert ranks == {"b": 0, "a": 1}
    enc = {r["basket_id"]: r["ranks"] for r in mining.encode_baskets(b, mining.rank_items(freq)).collect()}
    assert enc == {0: [0, 1], 1: [0], 2: [0], 3: [1]}


def test_format_rules_line(spark):
    rules = mining.apriori_rules(baskets_of(spark, SIX), 0.2, 2)
    line = mining.format_rules(rules).where("antecedent = array('p') and consequent = array('r')").first()["line"]
    assert line == "[p] => [r] :\t support :0.333333\t confidence :1.000000\t lift :3.000000"


def test_odd_tables_miners_agree(spark, odd):
    baskets = jobs.line_baskets(spark, odd)
    ap = mining.apriori_itemsets(baskets, 0.01, 8).select("items", "freq")
    fp = mining.fpgrowth_itemsets(baskets, 0.01).select("items", "freq")
    assert_same_rows([tuple(r) for r in ap.collect()], [tuple(r) for r in fp.collect()])
    assert ap.where(F.size("items") >= 2).count() > 0


def counted_baskets(spark, lines):
    """The baskets of ``lines``, and a count of how many were read so far."""
    reads = spark.sparkContext.accumulator(0)

    @F.udf("array<string>")
    def items(line):
        reads.add(1)
        return line.split(" ")

    df = spark.createDataFrame(list(enumerate(lines)), "basket_id long, line string")
    return df.select("basket_id", items("line").alias("items")), reads


def test_fpgrowth_itemsets_are_mined_once(spark):
    """Reading the itemsets again neither parses the baskets nor mines them again."""
    baskets, reads = counted_baskets(spark, SIX)
    itemsets = mining.fpgrowth_itemsets(baskets, 0.2)
    found = {tuple(r["items"]): r["freq"] for r in itemsets.collect()}
    assert found == {tuple(r["items"]): r["freq"] for r in itemsets.collect()} == brute_itemsets(SIX, 0.2)
    assert reads.value == len(SIX)


def test_fpgrowth_rules_are_mined_once(spark):
    baskets, reads = counted_baskets(spark, SIX)
    rules = mining.fpgrowth_rules(baskets, 0.2, 0.0)
    assert (rules.count(), rules.count()) == (36 + 51 + 36 + 10,) * 2
    assert reads.value == len(SIX)


def test_itemset_texts_are_mined_once(spark):
    baskets, reads = counted_baskets(spark, SIX)
    texts = mining.format_itemsets(mining.fpgrowth_itemsets(baskets, 0.2))
    assert texts.count() == texts.count() == 8 + 18 + 17 + 9 + 2
    assert reads.value == len(SIX)


def test_itemsets_of_one_size_are_mined_once(spark):
    baskets, reads = counted_baskets(spark, SIX)
    pairs = mining.filter_itemsets_by_size(mining.fpgrowth_itemsets(baskets, 0.2), 2)
    assert pairs.count() == pairs.count() == 18
    assert reads.value == len(SIX)


def test_basket_file_is_mined_once(spark, tmp_path, monkeypatch):
    """The written itemsets and the rules come from one run of the miner."""
    baskets, reads = counted_baskets(spark, SIX)
    monkeypatch.setattr(jobs, "line_baskets", lambda *_: baskets)
    assert jobs.basket_file_fpgrowth(spark, "", out_dir=str(tmp_path / "out")).count() == 36 + 51 + 36 + 10
    assert spark.read.parquet(str(tmp_path / "out" / "itemsets")).count() == 8 + 18 + 17 + 9 + 2
    assert reads.value == len(SIX)


def test_wide_baskets_are_shared_between_tasks(spark, monkeypatch):
    """Parts of a basket give the itemsets of the whole; repeated and null ids stay apart."""
    monkeypatch.setattr(mining, "BASKET_PART_ITEMS", 3)
    wide = [f"i{k:02d}" for k in range(14)]
    lines = [wide, wide[:9], wide[3:], wide[::2], ["z"], []]
    b = spark.createDataFrame(
        [(k, items) for k, items in zip([1, 1, None, None, 2, 3], lines)], "basket_id long, items array<string>"
    )
    got = {tuple(r["items"]): r["freq"] for r in mining.apriori_itemsets(b, 0.5, 4).collect()}
    want = brute_itemsets([" ".join(items) for items in lines], 0.5)
    assert got == {items: n for items, n in want.items() if len(items) <= 4} and any(len(i) == 4 for i in got)
