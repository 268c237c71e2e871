"""Reference SQL that states what a job returns, for checking the jobs with DuckDB.

Each ``<job>.sql`` file beside this module is DuckDB SQL over the input
tables registered as views under their names. It restates a job's semantics
independently of its Spark implementation; the tests compare the two.

Shared steps live in ``_<name>.sql`` fragments. A file names the fragments
it reads on a first line ``-- uses: a, b``; they are prepended as common
table expressions, in dependency order. A few column rules that every step
shares are written as macros and expanded here:

- ``PARSE_TS(x)``: lenient ISO text to a zoneless timestamp (see
  :mod:`carepulse.functions.time`), ``PARSE_DATE(x)`` its date;
- ``CLEAN(x)``: trimmed text with '' as NULL;
- ``RRATIO(n, d, places)``: n / d rounded half away from zero on the exact
  ratio, NULL when d is 0.
"""

from __future__ import annotations

import re
from importlib import resources

from carepulse.config import DEFAULT, Params

_DATETIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?$"


def _macro_parse_ts(x: str) -> str:
    t = f"trim({x})"
    return (
        "TRY_CAST(CASE"
        f" WHEN regexp_matches({t}, '^\\d{{4}}$') THEN {t} || '-01-01 00:00:00'"
        f" WHEN regexp_matches({t}, '^\\d{{4}}-\\d{{2}}$') THEN {t} || '-01 00:00:00'"
        f" WHEN regexp_matches({t}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}$') THEN {t} || ' 00:00:00'"
        f" WHEN regexp_matches({t}, '{_DATETIME}')"
        f" THEN replace(regexp_replace({t}, '(Z|[+-]\\d{{2}}:?\\d{{2}})$', ''), 'T', ' ')"
        " END AS TIMESTAMP)")


def _macro_parse_date(x: str) -> str:
    return f"CAST({_macro_parse_ts(x)} AS DATE)"


def _macro_clean(x: str) -> str:
    return f"NULLIF(trim({x}), '')"


def _macro_rratio(n: str, d: str, places: str) -> str:
    scale = 10 ** int(places)
    nn, dd = f"CAST(({n}) AS HUGEINT)", f"CAST(({d}) AS HUGEINT)"
    q = f"((2 * abs({nn}) * {scale} + {dd}) // (2 * {dd}))"
    return (f"(CASE WHEN {dd} <> 0 THEN CAST(sign({nn}) AS DOUBLE) * CAST({q} AS DOUBLE)"
            f" / {float(scale)!r} END)")


_MACROS = {"PARSE_TS": _macro_parse_ts, "PARSE_DATE": _macro_parse_date,
           "CLEAN": _macro_clean, "RRATIO": _macro_rratio}


def _split_args(text: str) -> list[str]:
    args, depth, cur, quote = [], 0, [], False
    for ch in text:
        if ch == "'" :
            quote = not quote
        if not quote and ch == "(":
            depth += 1
        elif not quote and ch == ")":
            depth -= 1
        if ch == "," and depth == 0 and not quote:
            args.append("".join(cur).strip())
            cur = []
        else:
            cur.append(ch)
    args.append("".join(cur).strip())
    return args


def expand_macros(sql: str) -> str:
    """Replace every macro call, innermost arguments first."""
    pattern = re.compile(r"\b(" + "|".join(_MACROS) + r")\(")
    while True:
        m = pattern.search(sql)
        if not m:
            return sql
        start, depth, i, quote = m.end(), 1, m.end(), False
        while depth:
            ch = sql[i]
            if ch == "'":
                quote = not quote
            elif not quote and ch == "(":
                depth += 1
            elif not quote and ch == ")":
                depth -= 1
            i += 1
        args = [expand_macros(a) for a in _split_args(sql[start:i - 1])]
        sql = sql[:m.start()] + _MACROS[m.group(1)](*args) + sql[i:]


def _read(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def _uses(text: str) -> list[str]:
    first = text.lstrip().splitlines()[0] if text.strip() else ""
    if first.startswith("-- uses:"):
        return [u.strip() for u in first[len("-- uses:"):].split(",") if u.strip()]
    return []


def _body(text: str) -> str:
    lines = text.strip().splitlines()
    if lines and lines[0].startswith("-- uses:"):
        lines = lines[1:]
    return "\n".join(lines).strip().rstrip(";")


def _fragments(names: list[str], seen: list[str]) -> None:
    for n in names:
        if n in seen:
            continue
        _fragments(_uses(_read(f"_{n}")), seen)
        seen.append(n)


def compose(name: str, params: Params = DEFAULT) -> str:
    """The full DuckDB SQL of one job: fragments as CTEs, macros expanded, parameters set."""
    text = _read(name)
    order: list[str] = []
    _fragments(_uses(text), order)
    body = _body(text)
    if order:
        ctes = ",\n".join(f"{n} AS (\n{_body(_read(f'_{n}'))}\n)" for n in order)
        if body.upper().startswith("WITH "):
            body = f"WITH {ctes},\n{body[5:]}"
        else:
            body = f"WITH {ctes}\n{body}"
    sql = expand_macros(body)
    return (sql.replace("{as_of}", params.as_of.isoformat())
            .replace("{run_ts}", params.run_ts.isoformat(sep=" ")))


def oracle_queries(params: Params = DEFAULT) -> dict[str, str]:
    """Job name to DuckDB SQL, with the run parameters filled in."""
    out = {}
    for item in resources.files(__name__).iterdir():
        if item.name.endswith(".sql") and not item.name.startswith("_"):
            out[item.name[:-4]] = compose(item.name[:-4], params)
    return dict(sorted(out.items()))
