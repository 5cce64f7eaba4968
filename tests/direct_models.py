"""NumPy reference implementations of the deterministic models, used to verify Spark's results."""

import numpy as np


def assign_fold_ids(n_rows, n_folds=5):
    """Return the fold id for each row of a table sorted by id."""
    return np.repeat(
        range(n_folds), [len(fold) for fold in np.array_split(range(n_rows), n_folds)]
    )


def fit_logistic_weights(x, y, c=1.0):
    """Fit the intercept and weights by minimising L2-regularised log loss with Newton's method."""
    design = np.column_stack([np.ones(len(x)), x])
    penalty = np.diag([0.0] + [1 / c] * x.shape[1])
    weights = np.zeros(design.shape[1])
    for _ in range(50):
        p = sigmoid(design @ weights)
        hessian = design.T * (p * (1 - p)) @ design + penalty
        weights -= np.linalg.solve(hessian, design.T @ (p - y) + penalty @ weights)
    return weights


def predict_logistic(x, y, new):
    """Fit a logistic regression with c = 1 and predict probabilities for `new`."""
    weights = fit_logistic_weights(x, y)
    return sigmoid(weights[0] + new @ weights[1:])


def predict_unscaled_logistic(x, y, new, c):
    """Like `predict_logistic`, but fit with damped IRLS to handle features of any scale."""
    mean = x.mean(axis=0)
    scale = np.where(np.ptp(x, axis=0) > 0, x.std(axis=0), 1)
    design, new = (np.insert((rows - mean) / scale, 0, 1, axis=1) for rows in (x, new))
    sqrt_penalty, weights = np.append(0, 1 / np.sqrt(c) / scale), np.zeros(
        design.shape[1]
    )

    def loss(w):
        return (
            np.logaddexp(0, (1 - 2 * y) * (design @ w)).sum()
            + sqrt_penalty**2 @ w**2 / 2
        )

    while True:
        p = sigmoid(design @ weights)
        sqrt_var = np.sqrt(np.maximum(p * (1 - p), 1e-30))
        system = np.vstack([design * sqrt_var[:, None], np.diag(sqrt_penalty)])
        step = np.linalg.lstsq(
            system, np.append((y - p) / sqrt_var, -sqrt_penalty * weights)
        )[0]
        next_weights = min(
            (weights + step / 2**halvings for halvings in range(20)), key=loss
        )
        if loss(next_weights) > loss(weights) - 1e-10:
            return sigmoid(new @ weights)
        weights = next_weights


def predict_gaussian_nb(x, y, new):
    """Fit Gaussian naive Bayes and predict probabilities for `new`."""
    log_likelihoods = []
    for rows in (x[y == 0], x[y == 1]):
        variance = rows.var(axis=0) + 1e-9 * x.var(axis=0).max()
        log_likelihoods.append(
            -(np.log(variance) + (new - rows.mean(axis=0)) ** 2 / variance) / 2
        )
    return sigmoid(
        np.log(y.mean() / (1 - y.mean()))
        + (log_likelihoods[1] - log_likelihoods[0]).sum(axis=1)
    )


def with_zero_imputation(model):
    """Wrap a model to impute non-finite values with 0."""
    return lambda x, y, new: model(
        _impute_non_finite(x, 0), y, _impute_non_finite(new, 0)
    )


def with_mean_imputation(model):
    """Wrap a model to impute non-finite values with the training set's column means."""

    def fit_and_predict(x, y, new):
        has_finite = np.isfinite(x).any(axis=0)
        x, new = x[:, has_finite], new[:, has_finite]
        means = x.mean(axis=0, where=np.isfinite(x))
        return model(_impute_non_finite(x, means), y, _impute_non_finite(new, means))

    return fit_and_predict


def cross_val_predict(model, train, test, features):
    """Return out-of-fold scores followed by fold-averaged test scores, each sorted by id."""
    train = train.sort_values("sk_id_curr")
    test = test.sort_values("sk_id_curr")
    x = train[features].to_numpy(float)
    y = train.target.to_numpy()
    new = test[features]
    folds = assign_fold_ids(len(x))
    train_splits = [(x[folds != fold], y[folds != fold]) for fold in range(5)]
    oof_scores = [
        model(*split, x[folds == fold]) for fold, split in enumerate(train_splits)
    ]
    test_scores = np.mean(
        [model(*split, new.to_numpy(float)) for split in train_splits], axis=0
    )
    return np.concatenate([*oof_scores, test_scores])


def sigmoid(margin):
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -margin))


def _impute_non_finite(x, fill_values):
    return np.where(np.isfinite(x), x, fill_values)
