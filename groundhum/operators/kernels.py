"""NumPy signal kernels that run inside Spark tasks.

Spark has no FFT and no recursive filter, so these few functions run on the
executors, one channel-day at a time, over Arrow batches handed out by
``applyInPandas`` / ``mapInPandas``.  They are plain functions of NumPy
arrays so they can be tested directly against analytic answers.

Everything else in the library is Spark SQL; the kernels never see more than
one channel-day series, whose size is bounded by sampling rate times 25 hours.
"""

from __future__ import annotations

import pickle
from functools import lru_cache

import numpy as np

SMALLEST_NORMAL = 2.2250738585072014e-308  # smallest positive normal double, the dB floor


def sample_offsets_us(count: int, rate: float) -> np.ndarray:
    """Microsecond offset of sample i: i * 1e6 / rate rounded half up."""
    return np.floor(np.arange(count, dtype=np.float64) * 1e6 / rate + 0.5).astype(np.int64)


def next_pow2(n: int) -> int:
    return 1 << max(0, int(n - 1).bit_length())


# ---------------------------------------------------------------- gap filling


def assemble_slice(starts_us, rates, blocks, ranks, lo_us=None, hi_us=None, unique: bool = True):
    """Merge record blocks of one channel into samples sorted by time.

    With ``unique`` one sample per time remains: ``ranks`` orders the records
    that give a sample at the same time and the lowest rank wins (archive
    before fallback, then file name and offset).  Without it every sample is
    returned.  Returns ``(ts_us, values, rates)``, optionally cut to
    ``lo_us <= ts < hi_us``.
    """
    # blocks in time order first: when they do not overlap no sample sort is needed
    by_start = sorted(range(len(blocks)), key=lambda i: (int(starts_us[i]), int(ranks[i])))
    size = sum(len(block) for block in blocks)
    ts, val = np.empty(size, dtype=np.int64), np.empty(size)
    counts, n = np.zeros(len(by_start), dtype=np.int64), 0
    for place, i in enumerate(by_start):
        times = int(starts_us[i]) + sample_offsets_us(len(blocks[i]), float(rates[i]))
        first = 0 if lo_us is None else int(np.searchsorted(times, lo_us))
        last = times.size if hi_us is None else int(np.searchsorted(times, hi_us))
        if last > first:
            counts[place] = last - first
            ts[n: n + last - first] = times[first: last]
            val[n: n + last - first] = blocks[i][first: last]
            n += last - first
    ts, val = ts[:n], val[:n]
    own_rates = np.array([float(rates[i]) for i in by_start])
    if np.all(own_rates == own_rates[:1]):  # one value seen n times takes no memory
        rate = np.broadcast_to(own_rates[0] if n else np.float64(0), n)
    else:
        rate = np.repeat(own_rates, counts)
    if n < 2 or bool(np.all(ts[1:] > ts[:-1])):
        return ts, val, rate
    rank = np.repeat(np.array([int(ranks[i]) for i in by_start]), counts)
    order = np.lexsort((rank, ts))
    ts, val, rate = ts[order], val[order], rate[order]
    if not unique:
        return ts, val, rate
    first = np.ones(ts.size, dtype=bool)
    first[1:] = ts[1:] != ts[:-1]
    return ts[first], val[first], rate[first]


GRID_POINTS = 1 << 20  # grid points computed together when a series is filled


class FilledSeries:
    """A regular series with its gaps filled by straight lines.

    Only the samples are held, and their places only if there are gaps.  Times
    and values are computed for the part that is read, so a long gap takes no memory.
    """

    def __init__(self, t0_us: int, rate: float, at: np.ndarray, known: np.ndarray):
        self.t0_us, self.rate, self.known = t0_us, rate, known
        self.first = int(at[0]) if at.size else 0
        self.size = int(at[-1]) - self.first + 1 if at.size else 0
        self.at = None if at.size == self.size else at

    def times(self, a: int, b: int) -> np.ndarray:
        return self.times_at(np.arange(a, b))

    def times_at(self, index: np.ndarray) -> np.ndarray:
        return self.t0_us + np.floor((index + self.first).astype(np.float64) * 1e6 / self.rate + 0.5).astype(np.int64)

    def values(self, a: int, b: int) -> np.ndarray:
        if self.at is None:
            return self.known[a:b].astype(np.float64, copy=False)
        low, high = self.first + a, self.first + b
        place = self.at.dtype.type  # a number of another type would have all places converted
        i = max(0, int(np.searchsorted(self.at, place(low), side="right")) - 1)
        j = int(np.searchsorted(self.at, place(high - 1))) + 1
        return np.interp(np.arange(low, high, dtype=np.float64), self.at[i:j].astype(np.float64), self.known[i:j])

    def all_values(self) -> np.ndarray:
        """The whole series; without gaps these are the samples in the type in which they are held."""
        if self.at is None:
            return self.known
        out = np.empty(self.size)
        for a in range(0, self.size, GRID_POINTS):
            b = min(a + GRID_POINTS, self.size)
            out[a:b] = self.values(a, b)
        return out

    def searchsorted(self, time_us: int) -> int:
        """Index of the first point at or after ``time_us``, as for an array of the times."""
        near = int((time_us - self.t0_us) * self.rate / 1e6) - self.first
        a, b = (min(max(near + d, 0), self.size) for d in (-2, 3))
        return a + int(np.searchsorted(self.times(a, b), time_us))


def _narrow(values: np.ndarray) -> np.ndarray:
    """``values`` as 32-bit whole numbers, which counts are, or unchanged if that loses anything."""
    with np.errstate(invalid="ignore"):
        whole = values.astype(np.int32)
    return whole if np.array_equal(whole, values) else values


class GridSamples:
    """Samples of one rate on their regular grid, collected part by part in time order.

    Samples of one time with differing values are dropped first; such samples
    must come in one part.  The grid is anchored at the first sample that
    remains, or at ``anchor_us``, with step 1 / rate; samples are snapped to the
    nearest grid point.  Points that collect differing values are dropped and
    become part of a gap.
    """

    def __init__(self, rate: float, anchor_us: int | None = None):
        self.rate, self.t0_us = rate, anchor_us
        self.at: list[np.ndarray] = []
        self.known: list[np.ndarray] = []

    def add(self, ts_us: np.ndarray, values: np.ndarray) -> None:
        if np.any(ts_us[1:] < ts_us[:-1]):
            order = np.argsort(ts_us, kind="stable")
            ts_us, values = ts_us[order], values[order]
        if np.any(ts_us[1:] == ts_us[:-1]):
            at = np.flatnonzero(np.concatenate(([True], np.diff(ts_us) != 0)))
            agree = np.minimum.reduceat(values, at) == np.maximum.reduceat(values, at)
            ts_us, values = ts_us[at][agree], values[at][agree]
        if ts_us.size and self.t0_us is None:
            self.t0_us = int(ts_us[0])
        for a in range(0, ts_us.size, GRID_POINTS):
            at = np.floor((ts_us[a: a + GRID_POINTS] - self.t0_us).astype(np.float64) * self.rate / 1e6 + 0.5)
            self.at.append(_narrow(at.astype(np.int64)))
            self.known.append(_narrow(values[a: a + GRID_POINTS]))

    def series(self) -> FilledSeries:
        """The series of all samples added; they are handed over, so this can be called once."""
        if not self.at:
            return FilledSeries(0, self.rate, np.empty(0, dtype=np.int64), np.empty(0))
        at, self.at = np.concatenate(self.at), []
        known, self.known = np.concatenate(self.known), []
        starts = np.ones(at.size, dtype=bool)
        np.not_equal(at[1:], at[:-1], out=starts[1:])
        if not starts.all():
            # per grid point: keep when all values agree, drop when they differ
            idx = np.flatnonzero(starts)
            low, high = np.minimum.reduceat(known, idx), np.maximum.reduceat(known, idx)
            agree = low == high
            at, known = at[idx][agree], low[agree]
        return FilledSeries(self.t0_us, self.rate, at, known)


def regular_series(ts_us: np.ndarray, values: np.ndarray, rate: float, anchor_us: int | None = None) -> FilledSeries:
    """One regular series from samples of one rate, by the rules of :class:`GridSamples`."""
    grid = GridSamples(rate, anchor_us)
    grid.add(ts_us, values)
    return grid.series()


def fill_regular(ts_us: np.ndarray, values: np.ndarray, rate: float, max_gap_s=None, anchor_us: int | None = None):
    """The whole of :func:`regular_series` as ``(ts_us, values, filled)``, without gaps longer than ``max_gap_s``."""
    series = regular_series(ts_us, values, rate, anchor_us)
    n, at = series.size, series.at
    out, ts_grid, filled = series.all_values().astype(np.float64, copy=False), np.empty(n, dtype=np.int64), np.full(n, at is not None)
    if at is not None:
        filled[at - series.first] = False
    for a in range(0, n, GRID_POINTS):
        ts_grid[a: a + GRID_POINTS] = series.times(a, min(a + GRID_POINTS, n))
    too_long = np.flatnonzero((np.diff(at) - 1) / rate > max_gap_s) if max_gap_s is not None and at is not None else []
    if not len(too_long):
        return ts_grid, out, filled
    keep = np.ones(n, dtype=bool)
    for j in too_long:
        keep[at[j] + 1 - series.first: at[j + 1] - series.first] = False
    return ts_grid[keep], out[keep], filled[keep]


# ------------------------------------------------------------- taper, detrend


def demean_taper(x: np.ndarray, fraction: float = 0.05) -> np.ndarray:
    """Remove the mean and apply a quarter-sine taper over fraction / 2 at each end."""
    n = x.size
    if n == 0:
        return x.astype(np.float64)
    y = np.subtract(x, x.mean(), dtype=np.float64)
    length = int(np.floor(fraction / 2 * n))
    if length > 0:
        k = np.arange(length, dtype=np.float64)
        w = np.sin(np.pi / 2 * k / length)
        y[:length] *= w
        y[n - length:] *= w[::-1]
    return y


def half_cosine_taper(npts: int, fraction: float = 0.1) -> np.ndarray:
    """Window equal to 1 in the middle with a half cosine over ``fraction`` of npts at each end."""
    w = np.ones(npts)
    edge = int(np.floor(npts * fraction + 0.5))
    if edge >= 2:
        k = np.arange(edge, dtype=np.float64)
        rise = 0.5 * (1.0 - np.cos(np.pi * k / (edge - 1)))
        w[:edge] = rise
        w[npts - edge:] = rise[::-1]
    elif edge == 1:
        w[0] = 0.0
        w[-1] = 0.0
    return w


# ------------------------------------------------------------------ responses

_UNIT_POWER = {  # power of s that turns H (counts per input unit) into counts per output unit
    ("M", "DISP"): 0, ("M", "VEL"): -1, ("M", "ACC"): -2,
    ("M/S", "DISP"): 1, ("M/S", "VEL"): 0, ("M/S", "ACC"): -1,
    ("M/S**2", "DISP"): 2, ("M/S**2", "VEL"): 1, ("M/S**2", "ACC"): 0,
}


def _roots(items) -> np.ndarray:
    if items is None:
        return np.zeros(0, dtype=np.complex128)
    return np.array([complex(r["re"], r["im"]) for r in items], dtype=np.complex128)


def stage_response(stage, f: np.ndarray):
    """Complex response of one stage at frequencies ``f`` in Hz (a scalar for a pure gain)."""
    kind = str(stage["kind"]).upper()
    gain = 1.0 if stage["gain"] is None else float(stage["gain"])
    if kind == "PAZ":
        a0 = 1.0 if stage["a0"] is None else float(stage["a0"])
        s = 2j * np.pi * f
        h = np.full(f.shape, gain * a0, dtype=np.complex128)
        tmp = np.empty_like(h)
        for z in _roots(stage["zeros"]):
            np.subtract(s, z, out=tmp)
            h *= tmp
        for p in _roots(stage["poles"]):
            np.subtract(s, p, out=tmp)
            h /= tmp
        return h
    if kind == "FIR":
        s = 2j * np.pi * f
        coeffs = np.asarray(stage["coefficients"] if stage["coefficients"] is not None else [], dtype=np.float64)
        rate = float(stage["input_rate"])
        step = np.exp(-s / rate)
        h = np.zeros(f.shape, dtype=np.complex128)
        for c in coeffs[::-1]:  # Horner's rule keeps memory at one vector per grid
            h *= step
            h += c
        delay = (coeffs.size - 1) / (2.0 * rate)
        h *= np.exp(s * delay)
        h *= gain
        return h
    return complex(gain)


def response(stages, input_unit: str, output: str, f: np.ndarray) -> np.ndarray:
    """Response in counts per DISP, VEL or ACC at frequencies ``f``; NaN where undefined."""
    f = np.asarray(f, dtype=np.float64)
    h = np.ones(f.shape, dtype=np.complex128)
    with np.errstate(divide="ignore", invalid="ignore"):
        for stage in stages:
            h *= stage_response(stage, f)
        power = _UNIT_POWER[(str(input_unit).upper(), output)]
        if power != 0:
            s = 2j * np.pi * f
            for _ in range(abs(power)):
                if power > 0:
                    h *= s
                else:
                    h /= s
    return h


def cosine_prefilter(f: np.ndarray, corners) -> np.ndarray:
    f1, f2, f3, f4 = corners
    c = np.zeros(f.shape)
    rise = (f >= f1) & (f <= f2)
    c[rise] = 0.5 * (1.0 - np.cos(np.pi * (f[rise] - f1) / (f2 - f1)))
    c[(f > f2) & (f < f3)] = 1.0
    fall = (f >= f3) & (f <= f4)
    c[fall] = 0.5 * (1.0 + np.cos(np.pi * (f[fall] - f3) / (f4 - f3)))
    return c


def largest_amplitude(h: np.ndarray) -> float:
    amp = np.abs(h)
    return float(np.max(amp, where=np.isfinite(amp), initial=0.0))


def inverse_filter(h: np.ndarray, f: np.ndarray, corners, water_level: float, peak: float | None = None) -> np.ndarray:
    """Pre-filter times the water-levelled inverse of ``h`` on the grid ``f``.

    The water level refers to ``peak``, by default the largest amplitude in ``h``.
    """
    amp = np.abs(h)
    finite = np.isfinite(amp)
    peak = largest_amplitude(h) if peak is None else peak
    floor = peak * 10.0 ** (-water_level / 20.0)
    c = cosine_prefilter(f, corners)
    out = np.zeros(f.shape, dtype=np.complex128)
    ok = finite & (amp > 0) & (c != 0)
    scale = np.maximum(amp[ok], floor) / amp[ok]
    out[ok] = c[ok] / (h[ok] * scale)
    return out


PLAIN_FFT_POINTS = 1 << 22  # longer transforms are done in blocks
BLOCK_POINTS = 1 << 18


def _twist(rows: np.ndarray, columns: int, points: int) -> np.ndarray:
    """exp(-2 pi i row column / points) for all columns, as a product of two short tables."""
    fine = 1 << (columns.bit_length() // 2)
    turn = (-2j * np.pi / points) * rows[:, None]
    coarse = np.exp(turn * np.arange(0, columns, fine))
    return (coarse[:, :, None] * np.exp(turn * np.arange(fine))[:, None, :]).reshape(len(rows), columns)


def filter_in_blocks(y: np.ndarray, points: int, gain, lines: int | None = None) -> np.ndarray:
    """``irfft(rfft(y, points) * gain(k), points)`` for a power of two, cut to the length of ``y``.

    ``gain`` takes an array of line numbers from 0 to ``points / 2``; it is zero
    from line number ``lines`` on, if that is given.  Even and
    odd samples form the real and imaginary parts of one matrix, which is
    transformed by columns, then by rows, in place.  Lines k and points / 2 - k
    are then in mirrored rows, where they are separated, weighted and joined.
    This holds ``points`` doubles and a few blocks, but not ``y``.
    """
    half = points // 2
    rows = 1 << (half.bit_length() // 2)
    columns = half // rows
    flat, n = np.zeros(points), y.size
    flat[:n] = y
    del y
    z = flat.view(np.complex128).reshape(rows, columns)
    wide, tall = max(1, BLOCK_POINTS // rows), max(1, BLOCK_POINTS // columns)
    for c in range(0, columns, wide):
        z[:, c: c + wide] = np.fft.fft(z[:, c: c + wide], axis=0)
    for r in range(0, rows, tall):
        z[r: r + tall] = np.fft.fft(z[r: r + tall] * _twist(np.arange(r, min(r + tall, rows)), columns, half), axis=1)

    used = np.arange(columns)  # columns with lines that pass, or with their counterparts
    if lines is not None and 2 * (lines // rows + 2) < columns:
        used = np.concatenate((used[: lines // rows + 2], used[-(lines // rows + 2):]))
    steps = np.exp(-2j * np.pi * rows * used / points)
    for r in [0, *range(1, rows // 2 + 1, tall)]:
        top = np.arange(r, min(r + tall, rows // 2 + 1)) if r else np.array([0])
        mirror = (rows - top) % rows
        # line k of a row has its counterpart in the mirrored row, read backwards
        back = columns - 1 - used if r else -used % columns
        here, there = z[np.ix_(top, used)], np.conj(z[np.ix_(mirror, back)])
        k = top[:, None] + rows * used
        turn = np.exp(-2j * np.pi * top / points)[:, None] * steps
        even, odd = (here + there) / 2, turn * (here - there) / 2j
        low, high = gain(k) * (even + odd), np.conj(gain(half - k)) * (even - odd)
        if r == 0:  # zero frequency and the Nyquist line are real
            low[0, 0], high[0, 0] = low[0, 0].real, high[0, 0].real
        even, odd = (low + high) / 2, (low - high) / 2 * np.conj(turn)
        z[top] = 0
        if r:
            z[mirror] = 0
            z[np.ix_(mirror, back)] = np.conj(even) + 1j * np.conj(odd)
        z[np.ix_(top, used)] = even + 1j * odd

    for r in range(0, rows, tall):
        z[r: r + tall] = np.fft.ifft(z[r: r + tall], axis=1) * np.conj(
            _twist(np.arange(r, min(r + tall, rows)), columns, half))
    for c in range(0, columns, wide):
        z[:, c: c + wide] = np.fft.ifft(z[:, c: c + wide], axis=0)
    del z
    flat.resize(n, refcheck=False)  # gives back the rest without a copy
    return flat


@lru_cache(maxsize=1_000)
def response_peak(stages: bytes, input_unit: str, output: str, rate: float, points: int) -> float:
    """Largest amplitude of pickled ``stages`` on the lines of a transform; the days of a channel share it."""
    known = pickle.loads(stages)
    pieces = (np.arange(a, min(a + BLOCK_POINTS, points // 2 + 1)) for a in range(0, points // 2 + 1, BLOCK_POINTS))
    return max(largest_amplitude(response(known, input_unit, output, k * rate / points)) for k in pieces)


def remove_response(x: np.ndarray, rate: float, stages, input_unit: str, output: str,
                    pre_filt=(0.01, 0.05, 28.0, 30.0), water_level: float = 60.0,
                    taper_fraction: float = 0.05) -> np.ndarray:
    """Counts to ground motion by spectral division over the whole trace.

    Long traces are transformed in blocks, with the response evaluated piece
    by piece, and where the pre-filter lets something pass.
    """
    n = x.size
    if n == 0:
        return np.zeros(0)
    m = next_pow2(2 * n)
    if m <= PLAIN_FFT_POINTS:
        y = demean_taper(x, taper_fraction)
        f = np.arange(m // 2 + 1, dtype=np.float64) * rate / m
        h = response(stages, input_unit, output, f)
        return np.fft.irfft(np.fft.rfft(y, m) * inverse_filter(h, f, pre_filt, water_level), m)[:n]

    peak = response_peak(pickle.dumps(stages), input_unit, output, rate, m)

    def gain(k: np.ndarray) -> np.ndarray:
        f = k * rate / m
        out = np.zeros(f.shape, np.complex128)
        passed = (f >= pre_filt[0]) & (f <= pre_filt[3])
        f = f[passed]
        out[passed] = inverse_filter(response(stages, input_unit, output, f), f, pre_filt, water_level, peak)
        return out

    return filter_in_blocks(demean_taper(x, taper_fraction), m, gain, int(pre_filt[3] * m / rate) + 2)


# ---------------------------------------------------------------- Butterworth


def butterworth_zpk(fmin: float, fmax: float, rate: float, corners: int = 4):
    """Digital zeros, poles and gain of the causal Butterworth band-pass.

    Analogue prototype, pre-warped edges ``2 r tan(pi f / r)``, band-pass (or
    high-pass when ``fmax`` reaches Nyquist) transform, then the bilinear map.
    """
    nyquist = rate / 2.0
    if fmin > nyquist:
        raise ValueError(f"fmin {fmin} Hz is above the Nyquist frequency {nyquist} Hz")
    proto = -np.exp(1j * np.pi * np.arange(-corners + 1, corners, 2) / (2 * corners))
    fs2 = 2.0 * rate
    wl = fs2 * np.tan(np.pi * fmin / rate)
    if fmax >= nyquist:
        poles = wl / proto
        zeros = np.zeros(corners, dtype=np.complex128)
        gain = 1.0
    else:
        wh = fs2 * np.tan(np.pi * fmax / rate)
        bw, wo = wh - wl, np.sqrt(wl * wh)
        lp = proto * bw / 2.0
        root = np.sqrt(lp * lp - wo * wo)
        poles = np.concatenate([lp + root, lp - root])
        zeros = np.zeros(corners, dtype=np.complex128)
        gain = bw ** corners
    degree = poles.size - zeros.size
    zd = (fs2 + zeros) / (fs2 - zeros)
    pd = (fs2 + poles) / (fs2 - poles)
    zd = np.concatenate([zd, -np.ones(degree)])
    kd = gain * np.real(np.prod(fs2 - zeros) / np.prod(fs2 - poles))
    return zd, pd, kd


def _pair_sections(zeros, poles, gain):
    """Group roots into second-order sections ``(b0, b1, b2, p1, p2)``."""
    upper = poles[poles.imag > 1e-14]
    real = np.sort(poles[np.abs(poles.imag) <= 1e-14].real)
    pairs = [(p, np.conj(p)) for p in upper]
    pairs += [(complex(real[i]), complex(real[i + 1]) if i + 1 < real.size else None)
              for i in range(0, real.size, 2)]
    zs = sorted(zeros, key=lambda z: (z.real, z.imag))
    plus = [z for z in zs if z.real > 0]
    minus = [z for z in zs if z.real <= 0]
    sections = []
    for i, (p1, p2) in enumerate(pairs):
        sz = []
        for pool in (plus, minus, plus, minus):
            if len(sz) < 2 and pool:
                sz.append(pool.pop())
        z1 = sz[0] if sz else 0.0
        z2 = sz[1] if len(sz) > 1 else 0.0
        b = np.array([1.0, -(z1 + z2), z1 * z2], dtype=np.complex128)
        if i == 0:
            b = b * gain
        sections.append((b, p1, p2))
    return sections


def _section_impulse(b, p1, p2, n: int) -> np.ndarray:
    """First n samples of a section's impulse response, in closed form."""
    k = np.arange(n, dtype=np.float64)
    h = np.zeros(n, dtype=np.complex128)
    if p2 is None:
        # (b0 + b1 z^-1) / (1 - p1 z^-1)
        r1 = b[0] + b[1] / p1
        h += r1 * np.exp(k * np.log(p1 + 0j))
        h[0] -= b[1] / p1
        return h.real
    bz = lambda z: b[0] + b[1] / z + b[2] / (z * z)
    r1 = bz(p1) / (1.0 - p2 / p1)
    r2 = bz(p2) / (1.0 - p1 / p2)
    h += r1 * np.exp(k * np.log(p1 + 0j)) + r2 * np.exp(k * np.log(p2 + 0j))
    h[0] += b[2] / (p1 * p2)
    return h.real


def causal_convolve(x: np.ndarray, h: np.ndarray) -> np.ndarray:
    """First ``x.size`` samples of the linear convolution of ``x`` with ``h``."""
    y = np.zeros(x.size)
    if h.size:
        for a, part in convolved_parts(lambda a, b: x[a:b], x.size, h):
            y[a: a + part.size] = part
    return y


def convolved_parts(read, n: int, h: np.ndarray):
    """First ``n`` samples of the linear convolution of a series with ``h``, as parts ``(index, values)`` in order.

    ``read(a, b)`` gives the samples from a to b.  A short ``h`` is applied by
    overlap-add in FFT blocks a few times its length, so the cost grows with
    ``n * log(len(h))`` and only one part is held; a long one by a single FFT.
    """
    m = h.size
    if n == 0:
        return
    if m * 8 >= n or n <= 1 << 16:
        size = next_pow2(n + m - 1)
        yield 0, np.fft.irfft(np.fft.rfft(read(0, n), size) * np.fft.rfft(h, size), size)[:n]
        return
    size = next_pow2(max(8 * m, 1 << 15))
    step = size - m + 1
    spec_h = np.fft.rfft(h, size)
    chunk = max(1, (1 << 20) // size)  # blocks transformed together, bounding memory
    tail = np.zeros(m - 1)
    for a in range(0, n, chunk * step):
        b = min(a + chunk * step, n)
        part = np.zeros((-(-(b - a) // step), step))
        part.reshape(-1)[: b - a] = read(a, b)
        out = np.fft.irfft(np.fft.rfft(part, size, axis=1) * spec_h, size, axis=1)
        out[0, : m - 1] += tail
        out[1:, : m - 1] += out[:-1, step:]
        tail = out[-1, step:].copy()
        yield a, out[:, :step].reshape(-1)[: b - a]


def impulse_length(poles: np.ndarray, n: int, decay: float = 1e-20) -> int:
    """Samples after which the slowest pole has decayed by ``decay`` (at most ``n``)."""
    radius = float(np.max(np.abs(poles)))
    if radius >= 1.0:
        return n
    need = int(np.ceil(np.log(decay) / np.log(radius) * 1.25)) + 16
    return int(min(max(need, 1), n))


def bandpass_impulse(n: int, rate: float, fmin: float, fmax: float, corners: int = 4) -> np.ndarray:
    """Impulse response of the causal Butterworth band-pass for a trace of ``n`` samples.

    That of the cascade of second-order sections is built in closed form and
    kept until it has decayed below 1e-20 of its size (or for the whole trace
    when it decays more slowly).
    """
    zeros, poles, gain = butterworth_zpk(fmin, fmax, rate, corners)
    length = impulse_length(poles, n)
    h = None
    for b, p1, p2 in _pair_sections(zeros, poles, gain):
        part = _section_impulse(b, p1, p2, length)
        h = part if h is None else causal_convolve(h, part)
    return h


def bandpass(x: np.ndarray, rate: float, fmin: float, fmax: float, corners: int = 4) -> np.ndarray:
    """Causal Butterworth band-pass from rest, one forward pass."""
    if x.size == 0:
        return np.zeros(0)
    return causal_convolve(x, bandpass_impulse(x.size, rate, fmin, fmax, corners))


class BandpassMemory:
    """What a series leaves behind in :func:`bandpass`, so that it can be filtered part by part.

    The filter is a sum of modes, one for each pole, and a mode remembers one
    complex number.  States of consecutive parts combine associatively.
    """

    def __init__(self, rate: float, fmin: float, fmax: float, corners: int = 4):
        zeros, self.poles, gain = butterworth_zpk(fmin, fmax, rate, corners)
        apart = 1 - self.poles[None, :] / self.poles[:, None]
        np.fill_diagonal(apart, 1.0)
        self.weights = gain * np.prod(1 - zeros[None, :] / self.poles[:, None], axis=1) / np.prod(apart, axis=1)

    def _powers(self, n: int):
        """Powers 0, 1, ... of each pole, until it has died away."""
        for pole in self.poles:
            yield np.exp(np.arange(impulse_length(np.array([pole]), n)) * np.log(pole)) if n else np.zeros(0, complex)

    def after(self, x: np.ndarray) -> np.ndarray:
        """The state that ``x`` leaves in a filter at rest."""
        return np.array([powers @ x[::-1][: powers.size] for powers in self._powers(x.size)])

    def join(self, before: np.ndarray, n: int, own: np.ndarray) -> np.ndarray:
        """The state after a part of ``n`` samples that leaves ``own`` from rest and began with ``before``."""
        return before * self.poles ** n + own

    def echo(self, state: np.ndarray, n: int) -> np.ndarray:
        """What ``state`` adds to the next ``n`` output samples."""
        out = np.zeros(n)
        for powers, pole, weight, held in zip(self._powers(n), self.poles, self.weights, state):
            out[: powers.size] += (weight * held * pole * powers).real
        return out


def bandpass_gain(f: np.ndarray, rate: float, fmin: float, fmax: float, corners: int = 4) -> np.ndarray:
    """Amplitude response of :func:`bandpass` at frequencies ``f``."""
    zeros, poles, gain = butterworth_zpk(fmin, fmax, rate, corners)
    z = np.exp(2j * np.pi * np.asarray(f, dtype=np.float64) / rate)
    h = gain * np.prod(z[:, None] - zeros[None, :], axis=1) / np.prod(z[:, None] - poles[None, :], axis=1)
    return np.abs(h)


# ------------------------------------------------------------------ rolling RMS


def rolling_rms(x: np.ndarray, rate: float, window_s: float):
    """Centred RMS every half window; returns ``(index, rms, n)``.

    Frames are ``[i - N // 2, i + (N - 1) // 2]`` clipped to the series, at
    ``i = hop, 2 hop, ...``; the value is NULL (NaN) with fewer than N // 2
    samples.
    """
    m = x.size
    big_n = int(np.floor(rate * window_s + 1e-9))
    hop = int(np.floor(rate * np.floor(window_s / 2) + 1e-9))
    if hop <= 0 or m <= hop:
        return np.zeros(0, dtype=np.int64), np.zeros(0), np.zeros(0, dtype=np.int64)
    idx = np.arange(hop, m, hop, dtype=np.int64)
    sq = x.astype(np.float64) ** 2
    if big_n == 2 * hop:
        block_ss = np.add.reduceat(sq, np.arange(0, m, hop))
        block_n = np.diff(np.append(np.arange(0, m, hop), m))
        k = idx // hop
        ss = block_ss[k - 1] + block_ss[k]
        cnt = block_n[k - 1] + block_n[k]
    else:
        cs = np.concatenate([[0.0], np.cumsum(sq)])
        lo = np.clip(idx - big_n // 2, 0, m)
        hi = np.clip(idx + (big_n - 1) // 2 + 1, 0, m)
        ss = cs[hi] - cs[lo]
        cnt = hi - lo
    with np.errstate(invalid="ignore", divide="ignore"):
        rms = np.sqrt(np.maximum(ss, 0.0) / cnt)
    rms[cnt < big_n // 2] = np.nan
    return idx, rms, cnt.astype(np.int64)


# ------------------------------------------------------------------- spectra


def segment_starts(n: int, rate: float, length_s: float, overlap: float, t0_us: int, ts_us: np.ndarray | FilledSeries):
    """Index ranges of complete segments on a regular series."""
    step_us = length_s * (1.0 - overlap) * 1e6
    need = int(round(length_s * rate))
    out = []
    j = 0
    while True:
        start = t0_us + int(np.floor(j * step_us + 0.5))
        a = int(ts_us.searchsorted(start))
        if a == n:
            break
        b = int(ts_us.searchsorted(start + int(round(length_s * 1e6))))
        if b - a == need:
            out.append((start, a, b))
        j += 1
    return out


def welch_power(seg: np.ndarray, rate: float):
    """Mean one-sided periodogram of a segment; returns ``(freqs, power)`` without zero frequency."""
    length = seg.size
    quarter = max(length // 4, 1)
    nfft = 1 << (quarter.bit_length() - 1)
    step = max(nfft // 4, 1)
    starts = np.arange(0, length - nfft + 1, step)
    w = half_cosine_taper(nfft, 0.1)
    t = np.arange(nfft, dtype=np.float64)
    frames = np.lib.stride_tricks.sliding_window_view(seg.astype(np.float64), nfft)[starts]
    tm = t.mean()
    tt = ((t - tm) ** 2).sum()
    means = frames.mean(axis=1, keepdims=True)
    slopes = ((frames - means) * (t - tm)).sum(axis=1, keepdims=True) / tt
    detrended = frames - means - slopes * (t - tm)
    spec = np.fft.rfft(detrended * w, nfft, axis=1)
    power = 2.0 * np.abs(spec) ** 2 / (rate * (w * w).sum())
    if nfft % 2 == 0:
        power[:, -1] /= 2.0  # the Nyquist line has no mirror image, so it is not doubled
    mean = power.mean(axis=0)
    freqs = np.arange(nfft // 2 + 1) * rate / nfft
    return freqs[1:], mean[1:]
