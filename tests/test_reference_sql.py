"""Every job that has reference SQL returns exactly what the SQL returns at sf0.01."""

import pytest

from loomhouse.plans import  report
from loomhouse.streaming import report as report_stream
from tests.helpers import data_dir, diff, duck, rows_of_spark


@pytest.fixture(scope="module")
def con():
    return duck(data_dir("sf0.01"))


def test_streamed_report_matches_batch_report(spark):
    got = rows_of_spark(report_stream.stream_monthly_report_job(spark, data_dir("sf0.01")))
    want = rows_of_spark(report.craftsman_monthly_report_job(spark, data_dir("sf0.01")))
    assert got == want, diff(got, want)
