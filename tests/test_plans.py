import datetime as dt
import re

from carepulse.config import Params
from carepulse.plans.models import ClinicalModels


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_marts_use_no_python_and_no_cartesian_product(spark, data_dir):
    m = ClinicalModels(spark, f"{data_dir}/sf0.001", Params(as_of=dt.date(2026, 7, 1)))
    for df in (m.care_gaps, m.utilization, m.population_health, m.deduped_conditions):
        text = plan_text(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
        assert "CartesianProduct" not in text


def test_care_gaps_scan_observations_once_and_push_filters(spark, data_dir):
    m = ClinicalModels(spark, f"{data_dir}/sf0.001")
    text = plan_text(m.care_gaps)
    assert text.count("observations.parquet") == 1
    obs = plan_text(m.observation_recency)
    assert "PushedFilters" in obs and "_raw" not in obs.split("ReadSchema")[1].split("\n")[0]


def test_outreach_limits_rows_before_the_shuffle(spark, data_dir):
    from carepulse.operators.scores import rank_outreach
    from carepulse.sources.tables import read_table
    df = rank_outreach(read_table(spark, f"{data_dir}/sf0.001", "gap_scores"), 10)
    assert "WindowGroupLimit" in plan_text(df) or "WindowGroupLimit" in \
        df._jdf.queryExecution().optimizedPlan().toString()


def test_value_trend_limits_rows_before_the_shuffle(spark, data_dir):
    from carepulse.operators.gaps import observation_value_trend
    m = ClinicalModels(spark, f"{data_dir}/sf0.001")
    text = plan_text(observation_value_trend(m.stage_observations))
    # A partial group limit sits right below the exchange on the window's keys, and the
    # measure codes are joined before the copies are dropped.
    lines = [line.strip(" :+-") for line in text.splitlines()]
    at = next(i for i, line in enumerate(lines)
              if re.match(r"Exchange hashpartitioning\(patient_id#\d+, loinc_code#\d+,", line))
    assert lines[at + 1].startswith("WindowGroupLimit")
    below = "\n".join(lines[at + 1:])
    assert below.index("HashAggregate") < below.index("BroadcastHashJoin")
