"""A plain-Python, batch-by-batch model of the load rules, for checking the Spark jobs.

It follows the rules literally: type every row, refuse a batch with a bad row,
keep one row per key within the batch, insert survivors whose stand-in key the
ledger lacks, then normalise the whole ledger.
"""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

DATE_FORMS = [
    (re.compile(r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"), "dmy"),
    (re.compile(r"^([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})$"), "dmy"),
    (re.compile(r"^([0-9]{4})-([0-9]{2})-([0-9]{2})$"), "ymd"),
]
MONEY = re.compile(r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$")
SENT_DATE = dt.date(2100, 12, 31)
ZERO = Decimal("0.00")


def parse_date(text):
    if text is None:
        return None
    for rx, order in DATE_FORMS:
        m = rx.match(text)
        if m:
            a, b, c = (int(x) for x in m.groups())
            y, mo, d = (c, b, a) if order == "dmy" else (a, b, c)
            try:
                return dt.date(y, mo, d)
            except ValueError:
                return None
    return None


def parse_money(text):
    """(ok, value)."""
    if text is None or text == "":
        return True, None
    if not MONEY.match(text):
        return False, None
    try:
        v = Decimal(text.strip()).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return False, None
    if abs(v) >= Decimal(10) ** 17:
        return False, None
    return True, v


def nz(x):
    return None if x == "" else x


def type_row(r):
    d = parse_date(r["transactiondate"])
    vals = {}
    ok = d is not None
    for c in ("debit", "credit", "balance"):
        good, v = parse_money(r[c])
        ok = ok and good
        vals[c] = v
    return ok, (d, nz(r["narration"]), vals["debit"], vals["credit"], vals["balance"],
                nz(r["sourcefile"]), nz(r["source"]))


def normalize(t):
    d, n, deb, cr, bal, sf, src = t
    n = n.upper() if n is not None else None
    if deb is not None and deb < 0 and src == "CBA":
        deb = -deb
    return (d, n, deb, cr, bal, sf, src)


def sentinel(t):
    d, n, deb, cr, bal = t[:5]
    return (d if d is not None else SENT_DATE, n if n is not None else "",
            deb if deb is not None else ZERO, cr if cr is not None else ZERO, bal if bal is not None else ZERO)


def pref_key(t):
    """Sort key putting the preferred copy first: greatest sourcefile (NULL first), then smallest source."""
    sf, src = t[5], t[6]
    return (0 if sf is None else 1, _neg(sf) if sf is not None else (), (0 if src is None else 1, src or ""))


def _neg(s):
    return tuple(-ord(ch) for ch in s) + (1,)


def dedup(rows):
    best = {}
    for t in rows:
        k = t[:5]
        if k not in best or pref_key(t) < pref_key(best[k]):
            best[k] = t
    return list(best.values())


def run_loads(landed_rows, ledger_rows, mode="after"):
    """landed_rows: dicts with batch_id; ledger_rows: tuples (key..., sourcefile, source).

    Returns (per-batch dict batch -> (status, distinct, inserted), final ledger tuples).
    """
    batches = {}
    for r in landed_rows:
        batches.setdefault(r["batch_id"], []).append(r)
    ledger = list(ledger_rows)
    out = {}
    for b in sorted(batches):
        typed = []
        ok_all = True
        for r in batches[b]:
            ok, t = type_row(r)
            ok_all = ok_all and ok
            typed.append(t)
        if not ok_all:
            out[b] = ("failed", None, 0)
            continue
        if mode == "before":
            typed = [normalize(t) for t in typed]
        surv = dedup(typed)
        keys = {sentinel(t) for t in ledger}
        new = [t for t in surv if sentinel(t) not in keys]
        ledger = [normalize(t) for t in ledger + new]
        out[b] = ("loaded", len(surv), len(new))
    return out, ledger
