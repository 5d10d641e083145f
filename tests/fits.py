"""Reference growth regressions, fitted directly on the full dataset."""

import numpy as np
import pandas as pd

from afterdeal.domain import FEATURES, TARGETS
from tests.support import run_reference_sql

TERMS = ["const", *FEATURES]


def load_model_matrix(data_dir: str) -> pd.DataFrame:
    return run_reference_sql("model_matrix", data_dir).to_pandas()


def build_design_matrix(matrix: pd.DataFrame) -> np.ndarray:
    return np.column_stack([np.ones(len(matrix)), matrix[list(FEATURES)]])


def fit_least_squares(matrix: pd.DataFrame, target: str) -> np.ndarray:
    return np.linalg.lstsq(build_design_matrix(matrix), matrix[target], rcond=1e-10)[0]


def coefficients(matrix: pd.DataFrame) -> pd.DataFrame:
    return pd.concat(
        [
            pd.DataFrame(
                {
                    "target": target,
                    "term": TERMS,
                    "coefficient": fit_least_squares(matrix, target),
                }
            )
            for target in TARGETS
        ],
        ignore_index=True,
    )


def index_by_term(result: pd.DataFrame, target: str) -> pd.DataFrame:
    return result[result["target"] == target].set_index("term").loc[TERMS]
