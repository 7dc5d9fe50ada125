"""Running totals keep every row, also with columns besides the keys and many partitions."""

from pyspark.sql import functions as F

from cairn.operators.manifests import import_manifests
from cairn.operators.sequence import running_total
from cairn.functions.paths import clean_path
from cairn.operators.vault import _until_expr


def test_no_row_is_lost_and_totals_are_exact(spark):
    rows = spark.range(200_000).select((F.col("id") % 3).alias("g"), "id", F.lit(1).alias("one"), F.sha2(F.col("id").cast("string"), 256).alias("extra"))
    found = running_total(rows, ["g"], ["id"], "one", "n").select("extra", ((F.col("n") - 1) * 3 + F.col("g") == F.col("id")).alias("right"))
    assert found.agg(F.countDistinct("extra"), F.min("right"), F.count("*")).first()[:] == (200_000, True, 200_000)


def test_unusual_line_characters_stay_in_paths(spark):
    body = "sha256 aa a b\nsha256 bb c\u0085"
    files = spark.createDataFrame([(1, "s", "f", None, body)], "manifest_id long, set_name string, file_name string, written_at timestamp, body string")
    assert sorted(r.path for r in import_manifests(files).collect()) == ["a b", "c\u0085"]
    assert spark.createDataFrame([("a/\u0085",)], "p string").select(clean_path("p")).first()[0] == "a/\u0085"


def test_counting_back_skips_version_gaps(spark):
    commits = spark.createDataFrame([(1, 1), (1, 2), (1, 4)], "vault_id long, version long")
    assert [_until_expr(commits, -n).first()["until_version"] for n in (1, 2)] == [2, 1]
