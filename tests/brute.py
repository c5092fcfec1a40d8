"""Straightforward single-machine versions of the indicator definitions.

They loop over one symbol at a time with pandas and plain Python, independently of the
Spark code, and serve as the expected values in tests.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd

EPS = 1e-9


def clean_bars(raw: pd.DataFrame, start=dt.date(2014, 1, 1)) -> pd.DataFrame:
    df = raw[pd.to_datetime(raw["date"]).dt.date >= start].copy()
    df = df.sort_values("fetched_at", kind="stable").drop_duplicates(["symbol", "date"], keep="last")
    ok_ratio = np.isfinite(df["adj_close"]) & np.isfinite(df["close"]) & (df["close"] != 0)
    ratio = (df["adj_close"] / df["close"].where(ok_ratio)).where(ok_ratio)
    for c in ["open", "high", "low", "close"]:
        df[c] = (df[c] * ratio).replace([np.inf, -np.inf], np.nan)
        df[c] = df[c].where(np.isfinite(df[c]))
    ok = df[["open", "high", "low", "close", "volume"]].notna().all(axis=1)
    df = df[ok].copy()
    return df[["symbol", "date", "open", "high", "low", "close", "volume"]].sort_values(["symbol", "date"]).reset_index(drop=True)


def smooth(xs, n, alpha):
    y, cnt, acc, out = None, 0, 0.0, []
    for x in xs:
        if x is not None and not (isinstance(x, float) and math.isnan(x)):
            cnt += 1
            if cnt < n:
                acc += x
            elif cnt == n:
                acc += x
                y = acc / n
            else:
                y = alpha * x + (1 - alpha) * y
        out.append(np.nan if y is None else y)
    return np.array(out, dtype=float)


def _div(a, b):
    a = np.asarray(a, dtype=float)
    b = np.asarray(b, dtype=float)
    with np.errstate(divide="ignore", invalid="ignore"):
        r = a / b
    r[(b == 0) | np.isnan(b) | np.isnan(a)] = np.nan
    return r


def _flag(cond):
    return np.where(np.nan_to_num(cond, nan=0).astype(bool), 1, 0)


def indicators(bars: pd.DataFrame) -> pd.DataFrame:
    """All price/volume indicators, one symbol at a time."""
    parts = []
    for _, g in bars.sort_values(["symbol", "date"]).groupby("symbol", sort=True):
        g = g.reset_index(drop=True).copy()
        c, h, lo, o = g["close"], g["high"], g["low"], g["open"]
        v = g["volume"].astype(float)
        n = len(g)
        c1 = c.shift(1)
        for k in [10, 20, 50, 200]:
            g[f"SMA_{k}"] = c.rolling(k).mean()
        for k in [9, 21, 50]:
            g[f"EMA_{k}"] = smooth(list(c), k, 2 / (k + 1))
        d = c - c1
        gain = [None if pd.isna(x) else max(x, 0.0) for x in d]
        loss = [None if pd.isna(x) else max(-x, 0.0) for x in d]
        for k in [7, 14, 21]:
            sg, sl = smooth(gain, k, 1 / k), smooth(loss, k, 1 / k)
            g[f"RSI_{k}"] = 100 * _div(sg, sg + sl)
        g["RSI_diff"] = g["RSI_14"] - g["RSI_14"].shift(1)
        e12, e26 = smooth(list(c), 12, 2 / 13), smooth(list(c), 26, 2 / 27)
        g["MACD"] = e12 - e26
        g["MACD_sig"] = smooth([None if np.isnan(x) else x for x in g["MACD"]], 9, 0.2)
        g["MACD_hist"] = g["MACD"] - g["MACD_sig"]
        g["MACD_cross"] = _flag(g["MACD"] > g["MACD_sig"])
        std = c.rolling(20).std(ddof=0)
        g["BB_mid"] = g["SMA_20"]
        g["BB_upper"] = g["SMA_20"] + 2 * std
        g["BB_lower"] = g["SMA_20"] - 2 * std
        g["BB_width"] = _div(g["BB_upper"] - g["BB_lower"], g["BB_mid"])
        g["BB_pos"] = _div(c - g["BB_lower"], g["BB_upper"] - g["BB_lower"] + EPS)
        g["BB_squeeze"] = _flag(g["BB_width"] < g["BB_width"].rolling(20).mean())
        tr = [h[0] - lo[0]] + [max(h[i] - lo[i], abs(h[i] - c[i - 1]), abs(lo[i] - c[i - 1])) for i in range(1, n)]
        g["ATR"] = smooth(tr, 14, 1 / 14)
        g["ATR_pct"] = _div(g["ATR"], c)
        g["ATR_ratio"] = _div(g["ATR"], g["ATR"].rolling(20).mean())
        g["Vol_SMA20"] = v.rolling(20).mean()
        g["Vol_ratio"] = _div(v, g["Vol_SMA20"] + EPS)
        g["Vol_SMA_ratio"] = _div(g["Vol_SMA20"], g["Vol_SMA20"].rolling(5).mean() + EPS)
        steps = [v[0]] + [np.sign(c[i] - c[i - 1]) * v[i] for i in range(1, n)]
        g["OBV"] = np.cumsum(steps)
        g["OBV_slope"] = g["OBV"] - g["OBV"].shift(5)
        tp = (h + lo + c) / 3
        g["VWAP_dist"] = _div(c - _div(np.cumsum(tp * v), np.cumsum(v)), c)
        for k in [5, 10, 20]:
            g[f"ROC_{k}"] = 100 * _div(c - c.shift(k), c.shift(k))
        for k in [1, 2, 3, 5, 10, 20]:
            g[f"Return_{k}d"] = _div(c, c.shift(k)) - 1
        for k, name in [(10, "10"), (20, "20"), (252, "52w")]:
            g[f"High_{name}"] = h.rolling(k).max()
            g[f"Low_{name}"] = lo.rolling(k).min()
            g[f"Pos_{name}"] = _div(c - g[f"Low_{name}"], g[f"High_{name}"] - g[f"Low_{name}"] + EPS)
        g["Body"] = _div(c - o, o + EPS)
        g["Shadow_up"] = _div(h - np.maximum(c, o), o + EPS)
        g["Shadow_dn"] = _div(np.minimum(c, o) - lo, o + EPS)
        g["Body_ratio"] = _div(g["Body"].abs(), g["Shadow_up"] + g["Shadow_dn"] + g["Body"].abs() + EPS)
        g["Higher_high"] = _flag(h > h.shift(1))
        g["Lower_low"] = _flag(lo < lo.shift(1))
        hi14, lo14 = h.rolling(14).max(), lo.rolling(14).min()
        raw = 100 * _div(c - lo14, hi14 - lo14)
        g["STOCH_k"] = pd.Series(raw).rolling(3).mean()
        g["STOCH_d"] = g["STOCH_k"].rolling(3).mean()
        g["WILLR"] = 100 * (_div(c - lo14, hi14 - lo14) - 1)
        cci = []
        for i in range(n):
            if i < 13:
                cci.append(np.nan)
                continue
            win = list(tp[i - 13 : i + 1])
            m = sum(win) / 14
            mad = sum(abs(x - m) for x in win) / 14
            cci.append(np.nan if mad == 0 else (tp[i] - m) / (0.015 * mad))
        g["CCI"] = cci
        up = h - h.shift(1)
        dn = lo.shift(1) - lo
        pdm = [None if i == 0 else (up[i] if (up[i] > dn[i] and up[i] > 0) else 0.0) for i in range(n)]
        mdm = [None if i == 0 else (dn[i] if (dn[i] > up[i] and dn[i] > 0) else 0.0) for i in range(n)]
        sp, sm = smooth(pdm, 14, 1 / 14), smooth(mdm, 14, 1 / 14)
        g["DI_plus"] = 100 * _div(sp, g["ATR"])
        g["DI_minus"] = 100 * _div(sm, g["ATR"])
        dx = 100 * _div(np.abs(g["DI_plus"] - g["DI_minus"]), g["DI_plus"] + g["DI_minus"])
        g["ADX"] = smooth([None if np.isnan(x) else x for x in dx], 14, 1 / 14)
        def mid(k):
            return (h.rolling(k).max() + lo.rolling(k).min()) / 2

        g["TENKAN"] = mid(9)
        g["KIJUN"] = mid(26)
        g["SENKOU_A"] = ((g["TENKAN"] + g["KIJUN"]) / 2).shift(26)
        g["SENKOU_B"] = mid(52).shift(26)
        g["Trend_strength"] = _div(g["EMA_21"] - g["EMA_50"], c + EPS)
        g["Volatility_20"] = g["Return_1d"].rolling(20).std(ddof=1)
        g["Vol_regime"] = _div(g["Volatility_20"], g["Volatility_20"].rolling(100).mean() + EPS)
        ph, pl = h.shift(1).rolling(20).max(), lo.shift(1).rolling(20).min()
        g["Breakout_20"] = _flag(c > ph)
        g["Breakdown_20"] = _flag(c < pl)
        g["Gap_pct"] = _div(o - c1, c1 + EPS)
        if n < 14:
            g["STOCH_k"] = g["STOCH_d"] = 50.0
            g["WILLR"] = -50.0
            g["CCI"] = 0.0
            g["ADX"] = g["DI_plus"] = g["DI_minus"] = 25.0
        if n < 52:
            for col in ["TENKAN", "KIJUN", "SENKOU_A", "SENKOU_B"]:
                g[col] = c
        g["ADX_trend"] = _flag(g["ADX"] > 25)
        cloud = np.fmax(g["SENKOU_A"], g["SENKOU_B"])
        g["ICH_cloud_pos"] = _flag(c > cloud)
        parts.append(g)
    return pd.concat(parts, ignore_index=True)


def compare(expected: pd.DataFrame, actual: pd.DataFrame, key: list[str], cols: list[str], rel: float = 1e-7) -> list[str]:
    """Mismatches between two frames on ``cols`` after aligning on ``key``."""
    e = expected.set_index(key).sort_index()
    a = actual.set_index(key).sort_index()
    problems = []
    if len(e) != len(a) or not e.index.equals(a.index):
        return [f"keys differ: expected {len(e)} rows, got {len(a)}"]
    for col in cols:
        x = pd.to_numeric(e[col], errors="coerce").to_numpy(dtype=float)
        y = pd.to_numeric(a[col], errors="coerce").to_numpy(dtype=float)
        both_nan = np.isnan(x) & np.isnan(y)
        close = np.isclose(x, y, rtol=rel, atol=1e-9)
        bad = ~(both_nan | close)
        if bad.any():
            i = int(np.argmax(bad))
            problems.append(f"{col}: {int(bad.sum())} rows differ, first at {e.index[i]}: {x[i]} vs {y[i]}")
    return problems


def market_context(bars: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
    """Index context and relative measures on each stock's own dates."""
    closes = dict(zip(index["date"], index["close"]))
    parts = []
    for _, g in bars.sort_values(["symbol", "date"]).groupby("symbol", sort=True):
        g = g.reset_index(drop=True).copy()
        m = pd.Series([closes.get(d, np.nan) for d in g["date"]], dtype=float)
        mf = m.ffill()
        for k in (1, 3, 5):
            g[f"MKT_ret_{k}d"] = _div(mf, mf.shift(k)) - 1
        d = m - m.shift(1)
        gain = [None if pd.isna(x) else max(x, 0.0) for x in d]
        loss = [None if pd.isna(x) else max(-x, 0.0) for x in d]
        sg, sl = smooth(gain, 14, 1 / 14), smooth(loss, 14, 1 / 14)
        g["MKT_rsi_14"] = 100 * _div(sg, sg + sl)
        g["MKT_trend_20_50"] = np.where(np.nan_to_num(m.rolling(20).mean() > m.rolling(50).mean(), nan=0).astype(bool), 1.0, 0.0)
        g["MKT_vol_10"] = g["MKT_ret_1d"].rolling(10).std(ddof=1)
        c = g["close"]
        rs = _div(c, c.shift(1)) - 1
        rm = g["MKT_ret_1d"].to_numpy()
        g["Rel_5"] = (_div(c, c.shift(5)) - 1) - g["MKT_ret_5d"]
        g["Rel_20"] = (_div(c, c.shift(20)) - 1) - (_div(mf, mf.shift(20)) - 1)
        beta, corr = [], []
        for i in range(len(g)):
            for n, out in ((60, beta), (20, corr)):
                if i < n - 1:
                    out.append(np.nan)
                    continue
                a, b = rs[i - n + 1 : i + 1], rm[i - n + 1 : i + 1]
                if np.isnan(a).any() or np.isnan(b).any():
                    out.append(np.nan)
                    continue
                cov = np.cov(a, b, ddof=1)[0, 1]
                if n == 60:
                    out.append(cov / (np.var(b, ddof=1) + EPS))
                else:
                    sa, sb = np.std(a, ddof=1), np.std(b, ddof=1)
                    out.append(np.nan if sa == 0 or sb == 0 else cov / (sa * sb))
        g["Beta_60"], g["Corr_20"] = beta, corr
        parts.append(g)
    return pd.concat(parts, ignore_index=True)
