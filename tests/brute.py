"""Plain-Python statements of the identity refresh, for checking the Spark jobs on small inputs."""

from __future__ import annotations

from decimal import Decimal

ATTRS = ("sjhm", "cysjhm", "xm", "cyxm", "hzhm", "jkkh", "jkdabh")


def _greatest(values):
    present = [v for v in values if v is not None]
    return max(present) if present else None


def _id_number(text):
    try:
        return Decimal(text) if text is not None and text.strip() == text and text.isdigit() else None
    except ArithmeticError:
        return None


def refresh(staging: list[dict], master: list[dict], keep_absent: bool) -> list[dict]:
    """The refreshed master as lists of dicts, following the rules row by row."""
    staged: dict[str, dict] = {}
    for key in sorted({r["jmsfzh"] for r in staging if r["jmsfzh"] is not None}):
        rows = [r for r in staging if r["jmsfzh"] == key]
        staged[key] = {a: _greatest([r[a] for r in rows]) for a in ATTRS}
    out = []
    master_keys = {m["jmsfzh"] for m in master if m["jmsfzh"] is not None}
    for m in master:
        k = m["jmsfzh"]
        if k is not None and k in staged:
            row = {"jmsfzh": k, "oneid": m["oneid"]}
            for a in ATTRS:
                row[a] = staged[k][a] if staged[k][a] is not None else m[a]
            out.append(row)
        elif keep_absent and k is not None:
            out.append(dict(m))
    numbers = [n for n in (_id_number(m["oneid"]) for m in master) if n is not None]
    top = max(numbers) if numbers else Decimal(0)
    fresh = [dict(jmsfzh=k, **staged[k]) for k in sorted(staged) if k not in master_keys]
    nameless = sorted(
        (dict(jmsfzh=None, **{a: r[a] for a in ATTRS}) for r in staging if r["jmsfzh"] is None),
        key=lambda r: tuple((r[a] is None, r[a] or "") for a in ATTRS),
    )
    for i, row in enumerate(fresh + nameless, start=1):
        row["oneid"] = str(top + i)
        out.append(row)
    return out


def refresh_by_load_date(staging: list[dict], master: list[dict]) -> list[dict]:
    current = master
    for day in sorted({r["load_date"] for r in staging}):
        current = refresh([r for r in staging if r["load_date"] == day], current, keep_absent=True)
    return current
