"""Reads that fail are errors, never empty tables; a failing file does not stop the others."""

from __future__ import annotations

import gzip
import os

import pytest
from shoplens.plans.reports import eda_summary
from pyspark.sql import types as T

HEADER = "event_time,event_type,product_id,category_id,category_code,brand,price,user_id,user_session\n"
LINE = "2019-11-01 00:00:{:02d} UTC,view,{},7,a.b,x,1.5,{},s\n"


def test_a_run_in_which_all_reports_fail_is_summarised(spark):
    assert [tuple(r) for r in eda_summary({"a": None}).collect()] == [("a", False, None)]
