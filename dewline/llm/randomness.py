"""Statistical tests of whether a token could be random data in a common text encoding."""

import math
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np

# Alphabet of each encoding, in ascending order of size.
ALPHABETS = {
    "hex": digits + "abcdef",
    "hex_upper": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base32_lower": ascii_lowercase + "234567",
    "base36": digits + ascii_lowercase,
    "base36_upper": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
    "base64_url": ascii_uppercase + ascii_lowercase + digits + "-_",
}


def infer_encoding(token: str) -> str | None:
    """Return the encoding with the smallest alphabet that covers the token, or None."""
    chars = set(token)
    return next(
        (name for name, alphabet in ALPHABETS.items() if chars.issubset(alphabet)), None
    )


def randomness_p_value(token: str, encoding: str) -> float:
    """Return the tests' combined p-value: uniform on [0, 1] for random tokens, near 0 otherwise.

    Uniformity is tested per symbol and per character class (digit, uppercase, lowercase), since
    short tokens only have enough samples for coarse bins. Fisher's method combines the p-values.
    """
    alphabet = ALPHABETS[encoding]
    translation_table = bytes.maketrans(alphabet.encode(), bytes(range(len(alphabet))))
    values = np.frombuffer(token.encode().translate(translation_table), np.uint8)
    counts = np.bincount(values, minlength=len(alphabet))
    char_classes = [symbol.isupper() + 2 * symbol.islower() for symbol in alphabet]
    p_values = (
        uniformity_test(counts, np.ones(len(alphabet))),
        uniformity_test(np.bincount(char_classes, counts), np.bincount(char_classes)),
        runs_test(values >= len(alphabet) // 2),
        serial_correlation_test(values),
    )
    return chi_squared_tail(
        -2 * sum(math.log(max(p, 1e-300)) for p in p_values), 2 * len(p_values)
    )


def uniformity_test(counts: np.ndarray, bin_widths: np.ndarray) -> float:
    """Return the p-value of Pearson's chi-squared test for counts proportional to bin widths."""
    counts = counts[bin_widths > 0]
    bin_widths = bin_widths[bin_widths > 0]
    expected = counts.sum() * bin_widths / bin_widths.sum()
    return chi_squared_tail(
        float(((counts - expected) ** 2 / expected).sum()), len(counts) - 1
    )


def runs_test(is_high: np.ndarray) -> float:
    """Return the p-value of the Wald-Wolfowitz runs test on a sequence of high and low symbols."""
    n, n_high = len(is_high), int(is_high.sum())
    if n_high in (0, n):
        return 0.5 ** (n - 1)
    n_runs = 1 + np.count_nonzero(is_high[1:] != is_high[:-1])
    mean = 1 + 2 * n_high * (n - n_high) / n
    return _two_sided_p_value(
        (n_runs - mean) / math.sqrt((mean - 1) * (mean - 2) / (n - 1))
    )


def serial_correlation_test(values: np.ndarray) -> float:
    """Return the p-value of a test for circular lag-1 autocorrelation in the symbol values."""
    n, centred = len(values), values - values.mean()
    if not centred.any():
        return 0.0
    correlation = centred @ np.roll(centred, 1) / (centred @ centred)
    std_dev = math.sqrt(n * (n - 3) / (n + 1)) / (n - 1)
    return _two_sided_p_value((correlation + 1 / (n - 1)) / std_dev)


def chi_squared_tail(statistic: float, dof: int) -> float:
    """Evaluate the chi-squared survival function at ``statistic`` using its finite series."""
    half = statistic / 2
    if half <= 0:
        return 1.0
    powers = (i + dof % 2 / 2 for i in range(dof // 2))
    series = sum(
        math.exp(k * math.log(half) - half - math.lgamma(k + 1)) for k in powers
    )
    return min(1.0, series + dof % 2 * math.erfc(math.sqrt(half)))


def _two_sided_p_value(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))
