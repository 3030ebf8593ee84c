"""Text files that jobs write, read back line by line."""

from tessera.plans import baskets


def written(spark, folder):
    return sorted(r["value"] for r in spark.read.text(str(folder)).collect())


def test_rule_and_itemset_files(spark, sf0001, tmp_path):
    settings = {"min_support": 0.01, "min_confidence": 0.2}
    baskets.basket_file_apriori_rules(spark, sf0001, out_dir=str(tmp_path / "rules"), **settings).collect()
    confident = spark.read.parquet(str(tmp_path / "rules" / "confident_rules")).collect()
    lines = written(spark, tmp_path / "rules" / "confident_rules_text")
    assert len(lines) == len(confident) > 0
    assert set(lines) < set(written(spark, tmp_path / "rules" / "rules_text"))
    for r in confident:
        assert any(all(item in line for item in [*r["antecedent"], *r["consequent"]]) for line in lines)

    baskets.basket_file_fpgrowth(spark, sf0001, out_dir=str(tmp_path / "sets"), **settings).collect()
    itemsets = spark.read.parquet(str(tmp_path / "sets" / "itemsets")).collect()
    assert any(len(r["items"]) > 1 for r in itemsets)
    assert written(spark, tmp_path / "sets" / "itemsets_text") == sorted(
        f"[{','.join(r['items'])}], {r['freq']}" for r in itemsets
    )
