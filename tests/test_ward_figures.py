"""Ward figures prepare their input once, however often the matching of labels needs it."""

from pyspark.sql import functions as F

from civitally.plans.activity import ward_pupils
from civitally.plans.grants import ward_tables


def _counted(df, reads):
    """``df``, adding every row that is read to the accumulator ``reads``."""
    def count(batches):
        for batch in batches:
            reads.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count, df.schema)


def _wards(spark):
    return spark.createDataFrame([("W1", "Mill Lane"), ("W2", "Harbour East")], "ward_code string, ward_name string")


def test_ward_tables_read_the_totals_once(spark):
    theme, other = "WARDS - FUNDED", "FUNDING"
    totals = spark.createDataFrame(
        [("a.xlsx", "spark", theme, "Mill lane", 2.5), ("a.xlsx", "spark", theme, "Mill lane", 4.0), ("a.xlsx", "spark", theme, "East Harbour", 1.0),
         ("a.xlsx", "spark", theme, None, 7.0), ("b.xlsx", "spark", theme, "Mill Lanes", 3.0), ("b.xlsx", "spark", other, "Mill Lane", 9.0)],
        "workbook string, programme string, theme string, metric string, total double")
    reads = spark.sparkContext.accumulator(0)
    got = ward_tables(_counted(totals, reads), _wards(spark)).select("workbook", "ward_code", "ward_name", "value").collect()
    assert sorted(map(tuple, got)) == [("a.xlsx", "W1", "Mill lane", 2), ("a.xlsx", "W1", "Mill lane", 4), ("a.xlsx", "W2", "East Harbour", 1),
                                       ("b.xlsx", "W1", "Mill Lanes", 3)]
    assert reads.value == 6


def test_ward_rows_are_found_with_their_best_labels(spark):
    """Rows are joined with the close labels alone, not once more with the best of them; groups with a null have no rows."""
    theme = "WARDS - FUNDED"
    totals = spark.createDataFrame(
        [("a.xlsx", "spark", theme, "mill lane", 1.0), ("a.xlsx", "spark", theme, "Mill Lane", 2.0), ("a.xlsx", "spark", theme, "Mill Lane", 2.0),
         ("a.xlsx", "kindle", theme, "Mill Lame", 3.0), (None, "spark", theme, "Mill Lane", 4.0), ("a.xlsx", None, theme, "Mill Lane", 5.0)],
        "workbook string, programme string, theme string, metric string, total double")
    tables = ward_tables(totals, _wards(spark))
    assert sorted(map(tuple, tables.select("programme", "ward_name", "value").collect())) == [("spark", "Mill Lane", 2), ("spark", "Mill Lane", 2)]
    assert tables._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1


def test_ward_pupils_read_the_activities_once(spark):
    activity = spark.createDataFrame([(1, 10.0, "['Mill Lane', 'Harbour Est']"), (2, 5.0, "['Mill Lane']"), (3, None, None)],
                                     "activity_id long, pupil_count double, wards string").withColumn("date", F.lit("2024-01-05").cast("timestamp_ntz"))
    reads = spark.sparkContext.accumulator(0)
    assert sorted(map(tuple, ward_pupils(_counted(activity, reads), _wards(spark)).collect())) == [("W1", 15.0), ("W2", 10.0)]
    assert reads.value == 3
