"""Analytic answers for the NumPy kernels that run inside the per channel-day tasks."""

from __future__ import annotations

import numpy as np
import pytest

from groundhum.operators import daily
from groundhum.operators import kernels as K
from groundhum.sources import instruments


def test_fill_regular_draws_straight_lines():
    ts, values, filled = K.fill_regular(np.array([0, 3_000_000]), np.array([0.0, 9.0]), 1.0)
    assert ts.tolist() == [0, 1_000_000, 2_000_000, 3_000_000]
    assert values.tolist() == [0.0, 3.0, 6.0, 9.0]
    assert filled.tolist() == [False, True, True, False]


def test_fill_regular_drops_disagreeing_overlap():
    ts = np.array([0, 1_000_000, 1_000_000, 2_000_000, 2_000_000, 3_000_000])
    values = np.array([0.0, 5.0, 7.0, 2.0, 2.0, 3.0])
    out_ts, out_v, filled = K.fill_regular(ts, values, 1.0)
    assert out_v.tolist() == [0.0, 1.0, 2.0, 3.0]
    assert filled.tolist() == [False, True, False, False]


def test_rolling_rms_known_values():
    idx, rms, n = K.rolling_rms(np.arange(1.0, 9.0), 1.0, 4)
    assert idx.tolist() == [2, 4, 6]
    assert np.allclose(rms, [2.738613, 4.636809, 6.595453], atol=1e-6)


def test_rolling_rms_of_sine_is_amplitude_over_root_two():
    rate, amp = 50.0, 3.0
    x = amp * np.sin(2 * np.pi * 2.0 * np.arange(0, 7200, 1 / rate))
    _, rms, _ = K.rolling_rms(x, rate, 600)
    assert np.allclose(rms[1:-1], amp / np.sqrt(2), rtol=1e-6)


def test_rolling_rms_scales_with_gain():
    x = np.random.default_rng(3).normal(size=5000)
    _, a, _ = K.rolling_rms(x, 10.0, 60)
    _, b, _ = K.rolling_rms(-7.0 * x, 10.0, 60)
    assert np.allclose(b, 7.0 * a)


@pytest.mark.parametrize("freq,gain", [(0.5, 0.000892), (2.0, 0.707107), (4.0, 0.999996), (6.0, 0.707107),
                                       (15.0, 0.001638)])
def test_bandpass_gain(freq, gain):
    assert K.bandpass_gain(np.array([freq]), 50.0, 2.0, 6.0)[0] == pytest.approx(gain, abs=2e-6)


def test_bandpass_passes_band_centre_and_matches_full_convolution():
    rate = 50.0
    t = np.arange(0, 1200, 1 / rate)
    y = K.bandpass(np.sin(2 * np.pi * 4.0 * t), rate, 2.0, 6.0)
    assert np.max(np.abs(y[len(y) // 2:])) == pytest.approx(1.0, abs=2e-3)
    x = np.random.default_rng(1).normal(size=100_000)
    zeros, poles, gain = K.butterworth_zpk(2.0, 6.0, rate)
    ref = x.copy()
    for b, p1, p2 in K._pair_sections(zeros, poles, gain):
        ref = K.causal_convolve(ref, K._section_impulse(b, p1, p2, x.size))
    assert np.max(np.abs(K.bandpass(x, rate, 2.0, 6.0) - ref)) < 1e-12


def test_bandpass_rejects_band_above_nyquist():
    with pytest.raises(ValueError):
        K.bandpass(np.ones(100), 1.0, 2.0, 6.0)


@pytest.mark.parametrize("name,amps", [("L22", [0.242524, 0.707088, 0.987439]),
                                       ("ZM500", [0.707566, 0.970216, 0.999203]),
                                       ("T120", [0.999995, 1.002629, 1.012187])])
def test_nominal_sensor_amplitudes(name, amps):
    h = K.response([instruments.paz_stage(name)], "M/S", "VEL", np.array([1.0, 2.0, 5.0]))
    assert np.allclose(np.abs(h), amps, atol=2e-6)


def test_remove_response_recovers_ground_motion():
    rate = 50.0
    t = np.arange(0, 600, 1 / rate)
    motion = np.sin(2 * np.pi * 4.0 * t)
    stage = instruments.paz_stage("L22")
    spec = np.fft.rfft(motion)
    f = np.fft.rfftfreq(motion.size, 1 / rate)
    counts = np.fft.irfft(spec * K.response([stage], "M/S", "VEL", f), motion.size)
    back = K.remove_response(counts, rate, [stage], "M/S", "VEL")
    middle = slice(motion.size // 5, 4 * motion.size // 5)
    assert np.max(np.abs(back[middle] - motion[middle])) < 2e-2


def test_remove_response_is_linear_in_counts():
    x = np.random.default_rng(2).normal(size=4000)
    stage = instruments.paz_stage("L22")
    a = K.remove_response(x, 20.0, [stage], "M/S", "DISP")
    b = K.remove_response(3.0 * x, 20.0, [stage], "M/S", "DISP")
    assert np.allclose(b, 3.0 * a)


def test_welch_white_noise_level():
    rate = 50.0
    x = np.random.default_rng(7).normal(size=int(1800 * rate))
    freqs, power = K.welch_power(x, rate)
    assert freqs.size == 16384 // 2
    level = 10 * np.log10(np.mean(power))
    assert level == pytest.approx(10 * np.log10(2 / rate), abs=0.1)


def test_welch_gain_of_ten_adds_twenty_db():
    x = np.random.default_rng(8).normal(size=4096)
    _, p1 = K.welch_power(x, 10.0)
    _, p2 = K.welch_power(10.0 * x, 10.0)
    assert np.allclose(10 * np.log10(p2) - 10 * np.log10(p1), 20.0)


def test_segments_of_two_days_with_halos():
    rate = 1.0
    ts = np.arange(-1800, 86400 + 1800, 1, dtype=np.int64) * 1_000_000
    segs = K.segment_starts(ts.size, rate, 1800, 0.5, int(ts[0]), ts)
    assert len(segs) == 99


@pytest.mark.parametrize("freq,centre_bin", [(25.0, 80), (12.5, 160)])
def test_line_on_bin_edges_counts_in_all_three_bins(freq, centre_bin):
    freqs = np.array([1.0, freq])
    bins, _, means, counts = daily.bin_means(np.array([-10.0, -20.0]), freqs, 0.02, 100.0)
    found = {int(b): (m, n) for b, m, n in zip(bins, means, counts) if b < 200}
    assert found == {centre_bin + d: (-20.0, 1) for d in (-1, 0, 1)}


def test_period_bins_cover_the_profile():
    freqs = np.arange(1, 16384 // 2 + 1) * 100.0 / 16384
    centres, lo, hi = daily.period_bins(freqs, 0.02, 100.0)
    assert centres.size == 985
    assert centres[-1] >= 100.0 > centres[-2]


def test_demean_taper_weights():
    y = K.demean_taper(np.full(100, 5.0) + np.arange(100) % 2, 0.05)
    assert y[0] == 0.0 and y[-1] == 0.0
    assert abs(np.mean(np.full(100, 5.0) + np.arange(100) % 2 - 5.5)) < 1e-12


def _direct_filter(x, b, a):
    """Plain difference-equation filter from rest, one sample at a time."""
    y = np.zeros(len(x))
    for n in range(len(x)):
        acc = sum(b[k] * x[n - k] for k in range(len(b)) if n - k >= 0)
        acc -= sum(a[k] * y[n - k] for k in range(1, len(a)) if n - k >= 0)
        y[n] = acc / a[0]
    return y


def test_bandpass_equals_difference_equation():
    rate = 20.0
    x = np.random.default_rng(11).normal(size=1500)
    zeros, poles, gain = K.butterworth_zpk(1.0, 4.0, rate)
    y = x.copy()
    for b, p1, p2 in K._pair_sections(zeros, poles, gain):
        den = np.real(np.poly([p1, p2])) if p2 is not None else np.real(np.poly([p1]))
        y = _direct_filter(y, np.real(b[: len(den)]), den)
    assert np.max(np.abs(K.bandpass(x, rate, 1.0, 4.0) - y)) < 1e-9


def test_welch_equals_explicit_dft():
    rate = 10.0
    x = np.random.default_rng(12).normal(size=256) + 0.01 * np.arange(256)
    freqs, power = K.welch_power(x, rate)
    nfft = 64
    w = K.half_cosine_taper(nfft, 0.1)
    t = np.arange(nfft)
    k = np.arange(nfft // 2 + 1)
    dft = np.exp(-2j * np.pi * np.outer(k, t) / nfft)
    acc = np.zeros(k.size)
    starts = range(0, 256 - nfft + 1, nfft // 4)
    for s0 in starts:
        seg = x[s0: s0 + nfft]
        slope, intercept = np.polyfit(t, seg, 1)
        spec = dft @ ((seg - (slope * t + intercept)) * w)
        p = 2 * np.abs(spec) ** 2 / (rate * np.sum(w * w))
        p[-1] /= 2
        acc += p
    want = acc / len(starts)
    assert np.allclose(freqs, k[1:] * rate / nfft)
    assert np.allclose(power, want[1:], rtol=1e-9)


@pytest.mark.parametrize("points", [1 << 10, 1 << 13, 1 << 20])
def test_filter_in_blocks_equals_the_plain_transform(points, monkeypatch):
    monkeypatch.setattr(K, "BLOCK_POINTS", 1 << 12)
    rng = np.random.default_rng(3)
    y = rng.normal(size=points // 2 - 5)
    weights = rng.normal(size=points // 2 + 1) + 1j * rng.normal(size=points // 2 + 1)
    want = np.fft.irfft(np.fft.rfft(y, points) * weights, points)[: y.size]
    assert np.allclose(K.filter_in_blocks(y, points, lambda k: weights[k]), want, rtol=0, atol=1e-12 * abs(want).max())


def test_long_traces_need_little_memory_beside_one_transform(monkeypatch):
    import tracemalloc
    stages = [{"kind": "PAZ", "gain": 1500.0, "a0": 1.0, "zeros": [{"re": 0.0, "im": 0.0}] * 2,
               "poles": [{"re": -0.037, "im": 0.037}, {"re": -0.037, "im": -0.037}]}]
    x = np.random.default_rng(4).normal(size=4_000_000).cumsum()
    tracemalloc.start()
    got = K.remove_response(x, 250.0, stages, "M/S", "VEL")
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 8 * K.next_pow2(2 * x.size) + 3 * x.nbytes + 400 * K.BLOCK_POINTS
    monkeypatch.setattr(K, "PLAIN_FFT_POINTS", 1 << 30)
    want = K.remove_response(x, 250.0, stages, "M/S", "VEL")
    assert np.allclose(got, want, rtol=0, atol=1e-10 * abs(want).max())


def test_a_blocked_transform_holds_no_copy_of_its_trace():
    import tracemalloc
    points = 1 << 23
    tracemalloc.start()
    got = K.filter_in_blocks(np.ones(points // 2), points, lambda k: np.ones(k.shape))
    size, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert np.allclose(got, 1.0) and size < 1.1 * got.nbytes
    assert peak < 8 * points + 180 * K.BLOCK_POINTS


@pytest.mark.parametrize("rate,fmin,fmax", [(100.0, 2.0, 6.0), (20.0, 0.01, 0.1), (100.0, 1.0, 60.0), (62.5, 0.001, 20.0)])
def test_a_series_filtered_in_parts_equals_one_pass(rate, fmin, fmax):
    x = np.random.default_rng(6).normal(size=30_000).cumsum()
    memory = K.BandpassMemory(rate, fmin, fmax)
    state, out = np.zeros(memory.poles.size, complex), []
    for part in np.split(x, [1, 1, 700, 20_000]):  # one part is empty
        out.append(K.bandpass(part, rate, fmin, fmax) + memory.echo(state, part.size))
        state = memory.join(state, part.size, memory.after(part))
    want = K.bandpass(x, rate, fmin, fmax)
    assert np.allclose(np.concatenate(out), want, rtol=0, atol=1e-9 * abs(want).max())


def test_lines_that_do_not_pass_need_no_gain(monkeypatch):
    monkeypatch.setattr(K, "BLOCK_POINTS", 1 << 12)
    points, passed, asked = 1 << 16, 5_000, 0
    y = np.random.default_rng(8).normal(size=points // 2 - 5)
    weights = np.where(np.arange(points // 2 + 1) < passed, 2.0 - 1.0j, 0.0)

    def gain(k):
        nonlocal asked
        asked += k.size
        return weights[k]

    want = np.fft.irfft(np.fft.rfft(y, points) * weights, points)[: y.size]
    assert np.allclose(K.filter_in_blocks(y, points, gain, passed), want, rtol=0, atol=1e-12 * abs(want).max())
    assert asked < points // 4


def test_days_of_a_channel_share_the_peak_of_their_response():
    stages = [{"kind": "GAIN", "gain": 7.0}]
    before = K.response_peak.cache_info().hits
    for seed in (1, 2):
        K.remove_response(np.random.default_rng(seed).normal(size=K.PLAIN_FFT_POINTS // 2 + 1), 250.0, stages, "M/S", "VEL")
    assert K.response_peak.cache_info().hits == before + 1
