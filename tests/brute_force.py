"""Slow, single-machine reference implementations of model fitting that share no code with the library's."""

import numpy as np
import pandas as pd

from pregame.schemas import DATASET, LABELS, NON_FEATURES, PROBABILITIES

FEATURES = [name for name in DATASET if name not in NON_FEATURES]


def complete(df):
    return df[
        df.label.isin(LABELS) & np.isfinite(df[FEATURES].astype(float)).all(axis=1)
    ]


def load_complete_rows(data_dir):
    return complete(pd.read_parquet(f"{data_dir}/labeled_games.parquet")).sort_values(
        "row_id"
    )


def hold_out_latest(df):
    is_test = df.event == df.event.dropna().max()
    return df[~is_test], df[is_test]


def find_gradient_root(gradient, n_params):
    """Find a root of a convex function's gradient using damped Newton steps with a finite-difference Jacobian."""
    params = np.zeros(n_params)
    for _ in range(200):
        jacobian = np.array(
            [
                gradient(params + delta) - gradient(params - delta)
                for delta in 1e-5 * np.eye(n_params)
            ]
        )
        step = np.linalg.solve(
            jacobian / 2e-5 + 1e-7 * np.eye(n_params), gradient(params)
        )
        params -= step / max(1, np.abs(step).max())
        if np.abs(gradient(params)).max() < 1e-10:
            return params
    raise AssertionError("The brute-force fit did not converge.")


class ReferenceLogisticRegression:
    """L2-regularized logistic regression. Features are standardized on `scaling`, which defaults to `train`."""

    def __init__(self, train, features=FEATURES, c=1.0, balanced=False, scaling=None):
        scaling = (train if scaling is None else scaling)[features]
        self.features = features
        self.mean = scaling.mean()
        self.scale = scaling.std(ddof=0).where(scaling.nunique() > 1, 1.0)
        one_hot = pd.get_dummies(train.label).astype(float)
        self.labels, x = list(one_hot.columns), self._inputs(train)
        sample_weight = c * (
            one_hot @ (len(train) / len(self.labels) / one_hot.sum())
            if balanced
            else one_hot.sum(axis=1)
        )
        sample_weight, one_hot = sample_weight.to_numpy()[:, None], one_hot.to_numpy()
        n_outputs = 1 if len(self.labels) == 2 else len(self.labels)

        def gradient(params):
            self.weights = params.reshape(-1, n_outputs)
            penalty = self.weights * (np.arange(x.shape[1]) < len(features))[:, None]
            return (
                x.T @ (sample_weight * (self._softmax(x) - one_hot))[:, -n_outputs:]
                + penalty
            ).ravel()

        gradient(find_gradient_root(gradient, x.shape[1] * n_outputs))

    def _inputs(self, df):
        return np.column_stack(
            [(df[self.features] - self.mean) / self.scale, np.ones(len(df))]
        )

    def _softmax(self, x):
        logits = np.column_stack([np.zeros(len(x)), x @ self.weights])[
            :, -len(self.labels) :
        ]
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def predict(self, df, labels=LABELS):
        probabilities = pd.DataFrame(
            self._softmax(self._inputs(df)), columns=self.labels
        )
        return probabilities.reindex(columns=list(labels), fill_value=0.0).to_numpy()

    def loss(self, df):
        return log_loss(df.label, self.predict(df))


def log_loss(labels, probabilities):
    clipped = np.clip(probabilities, 1e-15, 1)
    one_hot = np.array(labels)[:, None] == np.array(LABELS)
    return -np.log((clipped * one_hot).sum(axis=1) / clipped.sum(axis=-1)).mean()


def get_probabilities(predictions):
    return predictions[list(PROBABILITIES)].to_numpy()
