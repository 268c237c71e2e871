"""Features at the time of the label, against a build with that date; rows are made up."""

import datetime as dt

from pyspark.sql import functions as F

from carepulse.config import DEFAULT
from carepulse.operators import model as M
from carepulse.plans import point_in_time
from carepulse.plans.models import ClinicalModels
from carepulse.sources.tables import read_raw, read_table


def test_equals_a_build_of_the_cutoff_day(spark, data_dir):
    """For some cutoffs: the usual training features over the rows dated until then."""
    folder = f"{data_dir}/sf0.01"
    found = point_in_time.point_in_time_training_set(spark, folder).cache()
    assert found.columns == list(point_in_time.COLUMNS)
    assert found.where("days_since_last_encounter < 0 OR days_since_gap_obs < 30").count() == 0
    assert found.groupBy(*M.KEYS, "labelled_at").count().where("count > 1").count() == 0
    labels = read_table(spark, folder, "gap_labels")
    times = [r[0] for r in labels.where("labelled_at IS NOT NULL").select("labelled_at").distinct()
             .orderBy(F.xxhash64("labelled_at")).limit(3).collect()]
    for at in times:
        cutoff = at - dt.timedelta(days=30)
        raw = {}
        for name, time in point_in_time.RECORD_TIMES.items():
            table = read_raw(spark, folder, name)
            when = point_in_time.parse_timestamp(F.col(time)) if time else F.lit(None)
            raw[name] = table.where(when.isNull() | (when <= F.lit(str(cutoff)).cast("timestamp_ntz")))
        models = ClinicalModels(spark, folder, DEFAULT.with_(as_of=cutoff.date()), raw=raw)
        own = labels.where(F.col("labelled_at") == F.lit(str(at)).cast("timestamp_ntz"))
        expected = M.training_set(models.care_gaps, models.encounter_summary, own)
        got = found.where(F.col("labelled_at") == F.lit(str(at)).cast("timestamp_ntz"))
        assert sorted(map(str, got.drop("labelled_at").collect())) == sorted(
            map(str, expected.collect()))
