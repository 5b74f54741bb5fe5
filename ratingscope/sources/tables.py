"""Parquet tables of a warehouse folder, one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table; Catalyst prunes its columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def business(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "business")


def review(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "review")


def member(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "member")


def review_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "review_lines")


def business_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "business_lines")


def city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "city")


def category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "category")
