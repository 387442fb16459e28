"""Distribution tails for p-values, written with the standard library only.

Test statistics are aggregated by Spark; only their few numbers reach these
functions. The incomplete beta and gamma functions use the classic continued
fraction and series expansions (Press et al., *Numerical Recipes*, ch. 6).
"""

from __future__ import annotations

import math

_EPS = 3e-16
_TINY = 1e-300


def _betacf(a: float, b: float, x: float) -> float:
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > _TINY else _TINY)
    h = d
    for m in range(1, 10000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = 1.0 + aa / c
        c = c if abs(c) > _TINY else _TINY
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = 1.0 + aa / c
        c = c if abs(c) > _TINY else _TINY
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < _EPS:
            break
    return h


def betainc(a: float, b: float, x: float) -> float:
    """Regularized incomplete beta function I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    ln_front = (math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                + a * math.log(x) + b * math.log1p(-x))
    front = math.exp(ln_front)
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _betacf(a, b, x) / a
    return 1.0 - front * _betacf(b, a, 1.0 - x) / b


def gammainc_upper(a: float, x: float) -> float:
    """Regularized upper incomplete gamma function Q(a, x)."""
    if x <= 0.0:
        return 1.0
    if x < a + 1.0:
        ap, total, term = a, 1.0 / a, 1.0 / a
        for _ in range(100000):
            ap += 1.0
            term *= x / ap
            total += term
            if abs(term) < abs(total) * _EPS:
                break
        return max(0.0, 1.0 - total * math.exp(-x + a * math.log(x) - math.lgamma(a)))
    b = x + 1.0 - a
    c, d = 1.0 / _TINY, 1.0 / b
    h = d
    for i in range(1, 100000):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = b + an / c
        c = c if abs(c) > _TINY else _TINY
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < _EPS:
            break
    return math.exp(-x + a * math.log(x) - math.lgamma(a)) * h


def t_two_sided(t: float, df: float) -> float:
    """Two-sided p-value of Student's t with ``df`` degrees of freedom."""
    if t is None or df is None or df <= 0 or math.isnan(t):
        return float("nan")
    if math.isinf(t):
        return 0.0
    return betainc(df / 2.0, 0.5, df / (df + t * t))


def chi2_sf(x: float, df: float) -> float:
    """Upper tail of the chi-square distribution."""
    if x is None or df <= 0 or math.isnan(x):
        return float("nan")
    return gammainc_upper(df / 2.0, x / 2.0)


def f_sf(f: float, d1: float, d2: float) -> float:
    """Upper tail of the F distribution."""
    if f is None or d1 <= 0 or d2 <= 0 or math.isnan(f):
        return float("nan")
    if math.isinf(f):
        return 0.0
    if f <= 0:
        return 1.0
    return betainc(d2 / 2.0, d1 / 2.0, d2 / (d2 + d1 * f))


def norm_cdf(z: float) -> float:
    """Standard normal distribution function."""
    return 0.5 * math.erfc(-z / math.sqrt(2.0))


def norm_sf(z: float) -> float:
    """Standard normal upper tail."""
    return 0.5 * math.erfc(z / math.sqrt(2.0))


def norm_ppf(p: float) -> float:
    """Inverse standard normal distribution (Acklam's rational approximation,
    refined by one Newton step)."""
    if p <= 0.0:
        return -math.inf
    if p >= 1.0:
        return math.inf
    # coefficients of Acklam's published approximation
    a = [-3.969683028665376e+01, 2.209460984245205e+02, -2.759285104469687e+02,
         1.383577518672690e+02, -3.066479806614716e+01, 2.506628277459239e+00]
    b = [-5.447609879822406e+01, 1.615858368580409e+02, -1.556989798598866e+02,
         6.680131188771972e+01, -1.328068155288572e+01]
    c = [-7.784894002430293e-03, -3.223964580411365e-01, -2.400758277161838e+00,
         -2.549732539343734e+00, 4.374664141464968e+00, 2.938163982698783e+00]
    d = [7.784695709041462e-03, 3.224671290700398e-01, 2.445134137142996e+00,
         3.754408661907416e+00]
    lo = 0.02425
    if p < lo:
        qq = math.sqrt(-2 * math.log(p))
        x = (((((c[0] * qq + c[1]) * qq + c[2]) * qq + c[3]) * qq + c[4]) * qq + c[5]) / \
            ((((d[0] * qq + d[1]) * qq + d[2]) * qq + d[3]) * qq + 1)
    elif p <= 1 - lo:
        qq = p - 0.5
        r = qq * qq
        x = (((((a[0] * r + a[1]) * r + a[2]) * r + a[3]) * r + a[4]) * r + a[5]) * qq / \
            (((((b[0] * r + b[1]) * r + b[2]) * r + b[3]) * r + b[4]) * r + 1)
    else:
        qq = math.sqrt(-2 * math.log(1 - p))
        x = -(((((c[0] * qq + c[1]) * qq + c[2]) * qq + c[3]) * qq + c[4]) * qq + c[5]) / \
            ((((d[0] * qq + d[1]) * qq + d[2]) * qq + d[3]) * qq + 1)
    e = norm_cdf(x) - p
    u = e * math.sqrt(2 * math.pi) * math.exp(x * x / 2)
    return x - u / (1 + x * u / 2)


def shapiro_wilk(values: list[float]) -> tuple[float | None, float | None]:
    """Shapiro-Wilk W and p-value by Royston's 1995 approximation (algorithm AS R94).

    Returns (None, None) for fewer than 3 values or a constant sample.
    """
    x = sorted(float(v) for v in values)
    n = len(x)
    if n < 3 or x[-1] - x[0] == 0:
        return None, None
    if n == 3:
        a = [math.sqrt(0.5)]
    else:
        m = [norm_ppf((i - 0.375) / (n + 0.25)) for i in range(1, n + 1)]
        summ2 = sum(v * v for v in m)
        ssumm2 = math.sqrt(summ2)
        rsn = 1.0 / math.sqrt(n)
        # polynomial coefficients of the AS R94 algorithm
        c1 = [0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056]
        c2 = [0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633]

        def poly(cc, t):
            return sum(ci * t ** k for k, ci in enumerate(cc))

        an = m[-1] / ssumm2 + poly(c1, rsn)
        half = n // 2
        if n > 5:
            an1 = m[-2] / ssumm2 + poly(c2, rsn)
            phi = (summ2 - 2 * m[-1] ** 2 - 2 * m[-2] ** 2) / \
                  (1 - 2 * an ** 2 - 2 * an1 ** 2)
            a = [an, an1] + [m[n - 1 - i] / math.sqrt(phi) for i in range(2, half)]
        else:
            phi = (summ2 - 2 * m[-1] ** 2) / (1 - 2 * an ** 2)
            a = [an] + [m[n - 1 - i] / math.sqrt(phi) for i in range(1, half)]
    half = n // 2
    num = sum(a[i] * (x[n - 1 - i] - x[i]) for i in range(half)) ** 2
    mean = sum(x) / n
    den = sum((v - mean) ** 2 for v in x)
    w = min(1.0, num / den)
    if n == 3:
        p = max(0.0, 6.0 / math.pi * (math.asin(math.sqrt(w)) - math.asin(math.sqrt(0.75))))
        return w, p
    if w >= 1.0:
        return w, 1.0
    lw = math.log(1 - w)
    if n <= 11:
        gamma = -2.273 + 0.459 * n
        mu = 0.5440 - 0.39978 * n + 0.025054 * n ** 2 - 0.0006714 * n ** 3
        sigma = math.exp(1.3822 - 0.77857 * n + 0.062767 * n ** 2 - 0.0020322 * n ** 3)
        if lw >= gamma:
            return w, 1e-99
        z = (-math.log(gamma - lw) - mu) / sigma
    else:
        ln = math.log(n)
        mu = -1.5861 - 0.31082 * ln - 0.083751 * ln ** 2 + 0.0038915 * ln ** 3
        sigma = math.exp(-0.4803 - 0.082676 * ln + 0.0030302 * ln ** 2)
        z = (lw - mu) / sigma
    return w, norm_sf(z)


def mann_whitney_exact_sf(u: float, n1: int, n2: int) -> float:
    """Two-sided exact p-value of U for small samples without ties.

    Counts the arrangements for every U at once, as the coefficients of the Gaussian
    binomial; only used when a group holds at most 8 values.
    """
    few, many = sorted((n1, n2))
    ways = [1] + [0] * (n1 * n2)
    for i in range(1, few + 1):
        for k in range(len(ways) - 1, many + i - 1, -1):
            ways[k] -= ways[k - many - i]
        for k in range(i, len(ways)):
            ways[k] += ways[k - i]

    total = math.comb(n1 + n2, n1)
    umax = n1 * n2
    u_hi = max(u, umax - u)
    upper = sum(ways[int(math.ceil(u_hi)):]) / total
    return min(1.0, 2.0 * upper)
