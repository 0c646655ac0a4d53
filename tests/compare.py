"""Order-insensitive comparison of result rows with a tolerance on doubles."""

import datetime as dt
import math


def _norm(v):
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float):
            key.append((1, round(v, 4)))
        else:
            key.append((2, repr(v)))
    return key


def same_rows(left, right, rel=1e-9, abs_=1e-6):
    """True when two row lists are equal as multisets, doubles compared with tolerance."""
    a = sorted((tuple(_norm(v) for v in r) for r in left), key=_sort_key)
    b = sorted((tuple(_norm(v) for v in r) for r in right), key=_sort_key)
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    for x, y in zip(a, b):
        for u, w in zip(x, y):
            if isinstance(u, float) or isinstance(w, float):
                if u is None or w is None:
                    if u is not w:
                        return False, f"{x} vs {y}"
                elif not math.isclose(float(u), float(w), rel_tol=rel, abs_tol=abs_):
                    return False, f"{x} vs {y}"
            elif u != w:
                return False, f"{x} vs {y}"
    return True, ""
