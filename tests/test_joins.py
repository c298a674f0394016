"""The salted join for hot keys returns exactly what a plain join returns."""

from pyspark.sql import functions as F

from dimforge.operators.joins import JoinLimits, member_flag, skew_safe_left_join


def _left(spark):
    # One key holds most rows; a few other keys and NULL keys are mixed in.
    rows = [(i, "hot" if i % 10 else f"k{i % 7}") for i in range(400)] + [(1000, None), (1001, "missing")]
    return spark.createDataFrame(rows, "n int, key string")


def test_salted_left_join_equals_plain_join(spark):
    left = _left(spark)
    right = spark.createDataFrame([("hot", "H1"), ("hot", "H2"), ("k3", "K3"), (None, "N")], "key string, v string")
    tight = JoinLimits(broadcast_rows=0, hot_rows=50, salts=8)
    got = sorted(map(tuple, skew_safe_left_join(left, right, "key", tight).collect()), key=repr)
    want = sorted(map(tuple, left.join(right, "key", "left").select("n", "key", "v").collect()), key=repr)
    assert got == want
    assert skew_safe_left_join(left, right, "key", tight).columns == ["n", "key", "v"]


def test_salted_inner_join_equals_plain_join(spark):
    left = _left(spark)
    right = spark.createDataFrame([("hot", 1), ("k1", 2)], "key string, w int")
    tight = JoinLimits(broadcast_rows=0, hot_rows=50, salts=5)
    got = sorted(map(tuple, skew_safe_left_join(left, right, "key", tight, how="inner").collect()))
    want = sorted(map(tuple, left.join(right, "key").select("n", "key", "w").collect()))
    assert got == want


def test_null_keys_are_spread_and_kept(spark):
    left = spark.range(400).select(F.col("id").alias("n"), F.when(F.col("id") % 4 == 0, "k").alias("key"))
    right = spark.createDataFrame([("k", 1), (None, 2)], "key string, w int")
    tight = JoinLimits(broadcast_rows=0, hot_rows=200, salts=5)
    joined = skew_safe_left_join(left, right, "key", tight)
    assert "_salt" in joined._jdf.queryExecution().analyzed().toString()
    got = sorted(map(tuple, joined.collect()))
    assert got == [(n, None if n % 4 else "k", None if n % 4 else 1) for n in range(400)]


def test_member_flag_never_multiplies_rows(spark):
    left = _left(spark)
    keys = spark.createDataFrame([("hot",), ("hot",), ("k2",)], "key string")
    for limits in (JoinLimits(), JoinLimits(broadcast_rows=0, hot_rows=50, salts=4)):
        out = member_flag(left, "key", keys, "found", limits)
        assert out.count() == left.count()
        assert out.where(F.col("found").isNotNull()).count() == left.where("key in ('hot', 'k2')").count()


def test_load_without_broadcasts_equals_default(spark, data_root):
    """A whole employee load with every broadcast disabled and the hot employer salted
    gives the same dimension as the default plan."""
    from dimforge.plans.jobs import dimension_load_job
    from dimforge.plans.load import LoadOptions
    from dimforge.specs import EMPLOYEES

    data_dir = f"{data_root}/sf0.01"
    tight = LoadOptions(limits=JoinLimits(broadcast_rows=0, broadcast_wide_rows=0, hot_rows=20, salts=4))
    default = dimension_load_job(spark, data_dir, EMPLOYEES).dimension
    salted = dimension_load_job(spark, data_dir, EMPLOYEES, options=tight).dimension
    assert sorted(map(tuple, salted.collect()), key=repr) == sorted(map(tuple, default.collect()), key=repr)
