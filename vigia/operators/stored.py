"""Intermediate results kept in the folder that the whole cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame

from vigia.session import checkpoint_root


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the checkpoint folder, where a lost executor can't take it along."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint()
