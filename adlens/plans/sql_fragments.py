"""SQL pieces shared by the reference queries that test the jobs.

The reference queries are plain SQL over the input tables (as views named
after them). They state what a job returns in a second, independent form.
"""

from __future__ import annotations

# Whitespace for the blank test: the JVM's Character.isWhitespace set.
WHITESPACE_CLASS = r"\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}"


def not_blank_sql(c: str) -> str:
    return f"coalesce(regexp_matches({c}, '[^{WHITESPACE_CLASS}]'), false)"


def measures_sql(rules: str) -> dict[str, str]:
    """Per-row measure expressions for one rule set ('regional', 'terminal', 'strict')."""
    shown = "coalesce(requestmode = 2 and iseffective = 1, false)"
    clicked = "coalesce(requestmode = 3 and iseffective = 1, false)"
    request = "coalesce(requestmode = 1, false)"
    bid = "coalesce(iseffective = 1 and isbilling = 1 and isbid = 1, false)"
    win = f"({bid} and coalesce(iswin = 1 and adorderid <> 0, false))"

    def amount(c: str) -> str:
        return f"case when {win} and isfinite({c}) then {c} / 1000.0 else 0.0 end"

    return {
        "raw_requests": "true" if rules == "terminal" else f"({request} and coalesce(processnode in (1, 2, 3), false))",
        "valid_requests": f"({request} and coalesce(processnode in (2, 3), false))",
        "ad_requests": f"({request} and coalesce(processnode = 3, false))",
        "impressions": shown if rules == "strict" else f"(not {clicked})",
        "clicks": clicked if rules == "strict" else f"(not {shown})",
        "bids": bid,
        "wins": win,
        "win_amount": amount("winprice"),
        "payment_amount": amount("adpayment"),
    }


def measure_sums_sql(rules: str) -> str:
    m = measures_sql(rules)
    counts = [f"cast(sum(cast({m[k]} as int)) as bigint) as {k}" for k in list(m)[:7]]
    amounts = [f"sum({m[k]}) as {k}" for k in list(m)[7:]]
    return ",\n  ".join(counts + amounts)


def device_label_sql() -> str:
    return "case devicetype when 1 then '手机' when 2 then '平板' else '其他' end"


def os_label_sql() -> str:
    return "case client when 1 then 'android' when 2 then 'ios' when 3 then 'wp' else '其它' end"


def media_label_sql() -> str:
    return "case mediatype when 0 then '爱奇艺' when 1 then '腾讯新闻' when 2 then 'PPTV' else '其它' end"


def app_dictionary_sql(keep_trailing: bool) -> str:
    """Dictionary entries (appid, appname): later line wins, 5+ fields."""
    sep = r"[ \t\n\x0B\f\r]"
    line = "line" if keep_trailing else f"regexp_replace(line, '{sep}+$', '')"
    return f"""(select f[5] as appid, arg_max(f[2], line_no) as appname
   from (select line_no, regexp_split_to_array({line}, '{sep}') as f from app_dictionary)
   where len(f) >= 5 group by f[5])"""


# A decimal number as the jobs accept it (see adlens.functions.text).
DECIMAL_PATTERN_SQL = r"^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]? *$"


def decimal_sql(c: str) -> str:
    """Text to double: a decimal number as written, else 0."""
    return (
        f"(case when regexp_matches({c}, '{DECIMAL_PATTERN_SQL}') "
        f"then coalesce(try_cast(trim(regexp_replace({c}, '[dDfF] *$', '')) as double), 0.0) else 0.0 end)"
    )


def in_box_sql(lon: str, lat: str) -> str:
    return f"({lon} >= 73 and {lon} <= 136 and {lat} >= 3 and {lat} < 53)"


def _slice_index_sql(v: str, low: float, span: float, bits: int) -> str:
    n = 1 << bits
    w = span / n
    g = f"cast(floor(({v} - ({low})) / {w!r}) as bigint)"
    fixed = (
        f"({g} - cast(({g} * {w!r} + ({low})) > {v} as int) "
        f"+ cast((({g} + 1) * {w!r} + ({low})) <= {v} as int))"
    )
    return f"least(greatest({fixed}, 0), {n - 1})"


def geohash_sql(lon: str, lat: str, precision: int = 6) -> str:
    """The standard base-32 geohash of (lon, lat) as one SQL expression."""
    total = 5 * precision
    lon_bits, lat_bits = (total + 1) // 2, total // 2
    x = _slice_index_sql(lon, -180.0, 360.0, lon_bits)
    y = _slice_index_sql(lat, -90.0, 180.0, lat_bits)
    terms = [f"(((({x}) >> {lon_bits - 1 - i}) & 1) << {total - 1 - 2 * i})" for i in range(lon_bits)]
    terms += [f"(((({y}) >> {lat_bits - 1 - i}) & 1) << {total - 2 - 2 * i})" for i in range(lat_bits)]
    code = "(" + " + ".join(terms) + ")"
    alphabet = "0123456789bcdefghjkmnpqrstuvwxyz"
    chars = [f"substr('{alphabet}', cast((({code}) >> {total - 5 * (i + 1)}) & 31 as int) + 1, 1)" for i in range(precision)]
    return " || ".join(chars)


def device_ids_sql() -> str:
    """The event's prefixed, non-blank device ids in priority order, as a list."""
    kinds = [("imei", "IM"), ("mac", "MC"), ("idfa", "ID"), ("openudid", "OD"), ("androidid", "AD")]
    cols = [(b + s, p) for s in ("", "md5", "sha1") for b, p in kinds]
    items = ", ".join(f"case when {not_blank_sql(c)} then '{p}' || {c} end" for c, p in cols)
    return f"list_filter([{items}], lambda x: x is not null)"


def clock_seconds_sql(c: str) -> str:
    """Seconds from 1970-01-01 to a real ``yyyy-MM-dd HH:mm:ss`` time in ASCII digits, else null."""
    return (
        f"case when regexp_matches({c}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$') "
        f"and substr({c}, 12, 2) < '24' then cast(epoch(try_cast({c} as timestamp)) as bigint) end"
    )


def components_ctes(vertices: str, edges: str) -> str:
    """CTEs ``und`` and ``cc(id, comp)``: minimum-label connected components.

    ``vertices`` is a query with column ``id``; ``edges`` a query with
    columns ``a, b``. Meant to follow ``with recursive``; labels spread one
    hop per iteration until no label shrinks.
    """
    return f"""e_ as (select distinct a, b from ({edges}) where a is not null and b is not null and a <> b),
  und as (select a, b from e_ union select b, a from e_),
  v_ as (select id from ({vertices}) where id is not null union select a from und),
  cc(id, comp) using key (id) as (
    select v_.id, least(v_.id, coalesce(min(u.b), v_.id)) from v_ left join und u on u.a = v_.id group by v_.id
    union
    select u.a, min(c.comp)
    from cc c join und u on u.b = c.id
    join recurring.cc r on r.id = u.a
    group by u.a
    having min(c.comp) < min(r.comp)
  )"""
