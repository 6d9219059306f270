"""Pandas reference implementations used to validate the Spark jobs."""

import hashlib

import numpy as np
import pandas as pd

from tests.comparison import connect_duckdb
from txrisk import definitions
from txrisk.schemas import FEATURES
from txrisk.sources.tables import get_table_path


def table(data_dir, name):
    return pd.read_parquet(get_table_path(data_dir, name))


def query_reference_rows(data_dir, name):
    """Run the named SQL definition in DuckDB and return a pandas DataFrame."""
    relation = connect_duckdb(data_dir).sql(definitions.sql(name))
    return pd.DataFrame(relation.fetchall(), columns=list(relation.columns))


def fill_missing_features(records):
    return records[list(FEATURES)].replace([np.inf, -np.inf], np.nan).fillna(0.0)


def compute_uniform_draws(keys, purpose):
    def hash_to_uniform(key):
        return (
            int(hashlib.md5(f"42:{purpose}:{key}".encode()).hexdigest()[:13], 16)
            / 2**52
        )

    return keys.map(hash_to_uniform)


def areas(scores, labels):
    """Return the areas under the ROC and precision-recall curves."""
    cumulative_counts = (
        labels.groupby(scores.round(9)).agg(["sum", "count"]).iloc[::-1].cumsum()
    )
    true_pos = cumulative_counts["sum"].to_numpy()
    pred_pos = cumulative_counts["count"].to_numpy()
    recall = np.r_[0, true_pos / true_pos[-1]]
    false_positive_rate = np.r_[0, (pred_pos - true_pos) / (pred_pos - true_pos)[-1]]
    precision = np.r_[true_pos[0] / pred_pos[0], true_pos / pred_pos]
    return np.trapezoid(recall, false_positive_rate), np.trapezoid(precision, recall)


def compute_roc_auc(scores, labels):
    return areas(scores, labels)[0]
