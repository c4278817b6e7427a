"""The compact table of raw files: whole bodies, later and foreign landings, few files, changed bodies."""

import datetime as dt

import pytest
from brewlake.sources import fs, packed


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_object_stores_are_known_by_both_names(monkeypatch):
    monkeypatch.setenv("AWS_EC2_METADATA_DISABLED", "true")
    assert fs.executor_uri("s3a://bucket/a/b") == "s3://bucket/a/b"
    assert fs.executor_uri("wasbs://files@account.blob.core.windows.net/a") == "abfss://files@account.dfs.core.windows.net/a"
    assert fs.executor_uri("hdfs://host:8020/a") == "hdfs://host:8020/a" and fs.executor_uri("/a") == "/a"
    assert fs.fs_and_base("s3a://bucket/a/b?region=eu-west-1")[1] == "bucket/a/b"
    assert fs.fs_and_base("wasbs://files@account.blob.core.windows.net/a/")[1] == "files/a"
