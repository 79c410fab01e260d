"""DuckDB SQL reference implementations of this package's scalar functions, used in tests."""

from tablewright.functions.numbers import NUMBER_WORDS

SPACES = r"\t-\r\x{85}\pZ"


def _let(name: str, value: str, body: str) -> str:
    return f"list_transform([{value}], lambda {name}: {body})[1]"


def fold(text: str) -> str:
    return f"lower(regexp_replace({text}, '^[{SPACES}]+|[{SPACES}]+$', '', 'g'))"


def tidy(text: str) -> str:
    return _let(
        "t", fold(text), "CASE WHEN t NOT IN ('', 'none', 'nan', 'null') THEN t END"
    )


def date(text: str) -> str:
    body = r"""CASE
        WHEN contains(t, '0000') THEN NULL
        WHEN regexp_full_match(t, '\d{4}-\d\d?-\d\d?|\d{4}/\d\d?/\d\d?')
            THEN try_strptime(replace(t, '/', '-'), '%Y-%m-%d')
        WHEN regexp_full_match(t, '\d\d?-\d\d?-\d{4}|\d\d?/\d\d?/\d{4}')
            THEN coalesce(try_strptime(replace(t, '/', '-'), '%m-%d-%Y'),
                          try_strptime(replace(t, '/', '-'), '%d-%m-%Y'))
        WHEN regexp_full_match(t, '[a-z]+ \d\d? \d{4}')
            THEN coalesce(try_strptime(t, '%B %d %Y'), try_strptime(t, '%b %d %Y'))
        WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d[ t]\d\d:\d\d:\d\d')
            THEN try_strptime(replace(t, 't', ' '), '%Y-%m-%d %H:%M:%S')
        END"""
    return _let("t", fold(text), body)


def words(text: str) -> str:
    when_clauses = " ".join(
        f"WHEN '{word}' THEN {value}" for word, value in NUMBER_WORDS.items()
    )
    cleaned = rf"regexp_replace(lower({text}), '₹|rs\.?', '', 'g')"
    tokens = f"string_split_regex({cleaned}, '[{SPACES}-]')"
    values = f"""list_filter(
        list_transform({tokens}, lambda w: (CASE w WHEN 'point' THEN -1 {when_clauses} END)::DOUBLE),
        lambda v: v IS NOT NULL)"""
    integer_part = """list_sum(list_reduce(
        list_transform(vs[1:cut - 1], lambda v: [v]),
        lambda sums, v: CASE
            WHEN v[1] < 100 THEN [sums[1], coalesce(sums[2], 0) + v[1]]
            WHEN v[1] = 100 THEN [sums[1], coalesce(sums[2], 1) * 100]
            ELSE [sums[1] + coalesce(sums[2], 1) * v[1]] END,
        [0::DOUBLE]))"""
    fractional_part = """CASE WHEN list_min(vs[cut + 1:]) >= 0 AND list_max(vs[cut + 1:]) <= 9
        THEN ('0.' || array_to_string(vs[cut + 1:]::INT[], ''))::DOUBLE ELSE 0 END"""
    total = _let(
        "cut",
        "coalesce(list_position(vs, -1), len(vs) + 1)",
        f"{integer_part} + {fractional_part}",
    )
    return _let("vs", values, f"CASE WHEN len(vs) > 0 THEN {total} END")


def scale(text: str) -> str:
    return rf"""CASE WHEN regexp_matches({text}, '\d[{SPACES}]*k([^\pL\d_]|$)') THEN 1e3
        WHEN regexp_matches({text}, '\d[{SPACES}]*m([^\pL\d_]|$)') THEN 1e6 ELSE 1 END"""


def number(text: str) -> str:
    cleaned = r"regexp_replace(t, '₹|rs\.?', '', 'g')"
    body = rf"""coalesce(
        CASE WHEN regexp_full_match({cleaned}, '\d+') THEN TRY_CAST({cleaned} AS DOUBLE) END,
        {words("t")},
        TRY_CAST(regexp_replace(t, '[^\d.]', '', 'g') AS DOUBLE) * {scale("t")})"""
    return _let("t", fold(text), body)


def whole_id(text: str) -> str:
    decimal_value = "TRY_CAST(t AS DECIMAL(38, 18))"
    body = rf"""CASE WHEN regexp_full_match(t, '[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?')
        AND {decimal_value} = floor({decimal_value}) THEN TRY_CAST({decimal_value} AS BIGINT) END"""
    return _let("t", fold(text), body)


def to_cents(amount: str) -> str:
    return f"({amount} * 100)::HUGEINT"


def rounded_ratio(total_cents: str, count: str, halves_to_even: bool = False) -> str:
    """Build SQL to divide a total in cents by a count, rounding to cents with integer arithmetic."""
    quotient = f"abs({total_cents}) // {count}"
    twice_remainder = f"2 * (abs({total_cents}) % {count})"
    round_up_on_tie = f"({quotient}) % 2 = 1" if halves_to_even else "true"
    increment = f"({twice_remainder} > {count} OR {twice_remainder} = {count} AND {round_up_on_tie})::INT"
    return (
        f"((sign({total_cents}) * ({quotient} + {increment}))::DECIMAL(18, 0) * 0.01)"
    )


def rounded_mean(amount: str, window: str = "", halves_to_even: bool = False) -> str:
    total = f"sum({to_cents(amount)}) {window}"
    count = f"nullif(count({amount}) {window}, 0)"
    return f"{rounded_ratio(total, count, halves_to_even)}::DECIMAL(10, 2)"
