"""Tail probabilities for the test statistics of fitted models."""

import numpy as np

# Median absolute deviation of a normal distribution, in standard deviations.
NORMAL_MAD = 0.6745


def student_t_two_sided(t: float, dof: float) -> float:
    """Return the two-sided p-value of ``t`` under Student's t-distribution.

    Uses Craig's form, the mean of ``(1 + t**2 / (dof * sin(a)**2)) ** (-dof / 2)`` over all angles
    ``a``, which avoids cancellation error for any ``dof``. With ``tan(a) = exp(u)`` the integrand
    is smooth and decays to zero, so a simple sum over ``u`` is accurate to rounding error.
    """
    u = np.linspace(-40, 40, 5121)
    integrand = np.exp(-dof / 2 * np.log1p(t * t / dof * (1 + np.exp(-2 * u))))
    return float(np.average(integrand, weights=1 / np.cosh(u)))
