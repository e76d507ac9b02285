"""Reusable DataFrame -> DataFrame building blocks of the series jobs."""

from aidlens.operators.series import (
    cells,
    label_sectors,
    running_delta,
    scope,
    top_n_with_rest,
    top_sectors,
)

__all__ = [
    "cells",
    "label_sectors",
    "running_delta",
    "scope",
    "top_n_with_rest",
    "top_sectors",
]
