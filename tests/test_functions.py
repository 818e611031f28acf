"""Test column functions against Python's standard parsers. The malformed inputs are synthetic."""

import json
from datetime import timedelta
from decimal import Decimal
from functools import partial
from html.parser import HTMLParser
from itertools import combinations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, struct

from quartermill.functions import files, jsontext, links, numbers, quarters, text, times
from quartermill.functions.columns import sanitize_column_name
from quartermill.sources.scratch import create_small_dataframe

HYPOTHESIS_SETTINGS = settings(
    max_examples=10, deadline=None, database=None, derandomize=True
)

JSON_SCALARS = (
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
)
JSON_STRINGS = st.text(st.sampled_from('ab"\\[]{}:, 1.e\nö岚😀'), max_size=6)
JSON_VALUES = st.recursive(
    JSON_SCALARS | JSON_STRINGS,
    lambda inner: st.lists(inner, max_size=4)
    | st.dictionaries(JSON_STRINGS, inner, max_size=4),
)


def evaluate(spark, function, values, data_type="string"):
    df = create_small_dataframe(
        spark, [(value,) for value in values], f"given {data_type}"
    )
    return [row[0] for row in df.select(function(col("given"))).collect()]


def assert_maps(spark, function, cases, data_type="string"):
    assert dict(zip(cases, evaluate(spark, function, cases, data_type))) == cases


def test_integer_parsing_requires_ascii_digits_within_range(spark):
    invalid_cases = dict.fromkeys(
        [
            "2O13",
            "2013.0",
            "1_000",
            "٣",
            "1\n",
            "\t1",
            "1\xa0",
            "",
            " ",
            "-",
            "2147483648",
            None,
        ]
    )
    assert_maps(
        spark, numbers.to_int, {" +007 ": 7, "-2147483648": -(2**31), **invalid_cases}
    )
    assert_maps(
        spark,
        numbers.to_long,
        {"2147483648": 2**31, "9223372036854775808": None, "1e3": None},
    )


def test_to_double_parses_decimal_notation(spark):
    invalid_cases = dict.fromkeys(
        ["1.5d", "1f", "0x1p3", "1,204.5", "inf", "nan", ".", "1e", "1.5\n", "", None]
    )
    assert_maps(
        spark,
        numbers.to_double,
        {
            " +3.4": 3.4,
            ".5": 0.5,
            "1.25e1": 12.5,
            "-Infinity": float("-inf"),
            **invalid_cases,
        },
    )
    assert_maps(
        spark,
        lambda c: numbers.is_finite(numbers.to_double(c)),
        {"1": True, "NaN": False, "1e999": False},
    )


def test_latin1_maps_every_byte_to_its_code_point(spark):
    assert_maps(
        spark,
        text.decode_latin1,
        {bytes(range(256)): "".join(map(chr, range(256))), b"": ""},
        "binary",
    )
    assert_maps(spark, text.decode_utf8, {"ö".encode(): "ö", b"\xf6": None}, "binary")


def test_strip_matches_python(spark):
    padded = [f"{chr(code)}a b{chr(code)}" for code in range(256)]
    assert evaluate(spark, text.strip, padded) == [item.strip() for item in padded]


def test_file_names_and_sizes(spark):
    assert_maps(spark, files.basename, {"/a/b": "b", "b": "b", "/a/": "", None: ""})
    assert_maps(
        spark,
        lambda folder: files.join_path(folder, lit("n")),
        {"a": "a/n", "a/": "a/n"},
    )
    assert_maps(
        spark,
        lambda name: files.matches(name, "a_%*.x"),
        {"a_%.x": True, "a_%\n.x": True, "ab%.x": False},
    )
    assert_maps(
        spark,
        files.source_label,
        {"population.json": "Population", "Population.json": "BLS"},
    )
    assert_maps(
        spark,
        lambda size: files.bytes_to_unit(size, files.KB),
        {128: 0.12, 384: 0.38, 0: 0.0},
        "bigint",
    )


def test_quarter_and_hour_conversions(spark):
    assert_maps(
        spark,
        lambda period: quarters.quarter_number(lit(2020), period),
        {"Q01": 8080, "Q04": 8083},
    )
    assert_maps(
        spark,
        lambda n: struct(*quarters.year_and_period(n)),
        {8084: (2021, "Q01")},
        "int",
    )
    hours = {
        timedelta(minutes=119): 1,
        timedelta(hours=2): 2,
        timedelta(microseconds=-1): -1,
    }
    assert_maps(spark, times.whole_hours, hours, "interval day to second")


def test_sanitized_column_names_are_unique_lowercase_identifiers():
    names = [
        "status",
        "Status",
        "a b",
        "a_b",
        "a.b",
        "",
        "岚",
        "1st",
        "file_name",
        "x" * 300,
    ]
    sanitized = [sanitize_column_name(name, taken=["file_name"]) for name in names]
    assert sanitized[0] == "status" and "file_name" not in sanitized
    assert len(set(sanitized)) == len(names) and all(
        name.isidentifier() and name.islower() for name in sanitized
    )


def test_normal_form_returns_null_for_invalid_json(spark):
    json_strings = ["", " ", "[1", "[1,]", "[1] x", "[1]]", "1,2", '"a', None]
    json_strings += ["{'a': 1}", "[NaN]", "01", '["a\tb"]', "\N{BOM}[1]"]
    assert evaluate(spark, jsontext.normal_form, json_strings) == [None] * len(
        json_strings
    )


def test_normal_form_ignores_only_formatting_differences(spark):
    equivalent = [
        '{"a":1.5,"b":"ö/"}',
        ' {\n "a" : 1.50, "b": "\\u00f6\\/"}\n',
        '{"\\u0061":15e-1,"b":"ö/"}',
    ]
    different = [
        '{"b":"ö/","a":1.5}',
        '{"a":1.5,"b":"Ö/"}',
        '{"a":1.5,"b":"ö /"}',
        "1",
        "1.0",
        '"1"',
        "null",
        '"null"',
    ]
    assert len(set(evaluate(spark, jsontext.normal_form, equivalent))) == 1
    assert all(
        a != b
        for a, b in combinations(
            evaluate(spark, jsontext.normal_form, equivalent[:1] + different), 2
        )
    )


def test_normal_form_preserves_numbers_beyond_double_precision(spark):
    equivalent_literals = [
        ["1e999", "10.0E+998", "0.01e1001"],
        ["-1e-999"],
        ["0.10000000000000000001", "1.00000000000000000010e-1"],
        ["0.1", "0.10000000000000000000000", "1e-1"],
        ["123.456789012345678901", "0.123456789012345678901e3"],
        ["0.00123456789012345678"],
        ["2e23", "200000000000000000000000.0"],
        ["0.0", "0e999"],
    ]
    json_strings = [
        f'{{"1e999": [{number}, "2e999"]}}'
        for group in equivalent_literals
        for number in group
    ]
    *normalized, invalid = evaluate(
        spark, jsontext.normal_form, [*json_strings, "{1e999: 1}"]
    )
    parse_exact = partial(json.loads, parse_float=Decimal)
    assert list(map(parse_exact, normalized)) == list(map(parse_exact, json_strings))
    assert len(set(normalized)) == len(equivalent_literals) and invalid is None


@HYPOTHESIS_SETTINGS
@given(st.lists(JSON_VALUES, min_size=15, max_size=30))
def test_normal_form_preserves_values_and_key_order(spark, values):
    normalized = evaluate(
        spark,
        jsontext.normal_form,
        [json.dumps(value, ensure_ascii=False) for value in values],
    )
    assert normalized == evaluate(
        spark, jsontext.normal_form, [json.dumps(value, indent=2) for value in values]
    )
    assert [json.dumps(json.loads(item)) for item in normalized] == [
        json.dumps(value) for value in values
    ]


@HYPOTHESIS_SETTINGS
@given(st.lists(JSON_VALUES, min_size=15, max_size=30))
def test_json_rewrites_preserve_structure(spark, values):
    def get_types(value):
        if isinstance(value, dict):
            return {key: get_types(item) for key, item in value.items()}
        return (
            [get_types(item) for item in value]
            if isinstance(value, list)
            else type(value)
        )

    json_strings = [json.dumps(value) for value in values]
    shapes = evaluate(
        spark, lambda c: jsontext.shape_of(jsontext.normal_form(c)), json_strings
    )
    assert [get_types(json.loads(shape)) for shape in shapes] == get_types(values)
    quoted = evaluate(spark, jsontext.quote_fractions, json_strings)
    assert [json.loads(item) for item in quoted] == [
        json.loads(item, parse_float=str) for item in json_strings
    ]


def test_json_strings_are_not_extracted_as_arrays_or_objects(spark):
    cases = {
        '[[1],"[2]",{},null]': ["[1]", None, None, None],
        '"[[1]]"': None,
        "{}": None,
        "[]": [],
    }
    assert_maps(
        spark, lambda c: jsontext.extract_items_of_type(c, jsontext.ARRAY), cases
    )
    cases = {'["{}",{"a":"{"}]': [None, '{"a":"{"}']}
    assert_maps(
        spark, lambda c: jsontext.extract_items_of_type(c, jsontext.OBJECT), cases
    )


def test_long_inputs_do_not_overflow_regex_stack(spark):
    long_json = json.dumps(
        [{"a": "\\" * 200_000}, *range(200_000), 1.5], separators=(",", ":")
    )
    assert evaluate(spark, jsontext.quote_fractions, [long_json])[0].endswith(',"1.5"]')
    assert evaluate(spark, jsontext.shape_of, [long_json])[0].endswith(",0,0.0]")
    long_page = "<!--" + "x" * 500_000 + "--><a" + " b=c" * 100_000 + " href=pr.x>"
    assert evaluate(spark, links.hrefs, [long_page]) == [["pr.x"]]


class AnchorCollector(HTMLParser):
    def __init__(self, page):
        super().__init__()
        self.hrefs = []
        self.feed(page)

    def handle_starttag(self, tag, attrs):
        if tag == "a" and dict(attrs).get("href") is not None:
            self.hrefs.append(dict(attrs)["href"])


MARKUP = [
    '<A HREF="/pub/pr.a">',
    "<a class=k href='pr.b'>",
    "<a href=/x/pr.c>",
    '<a href="pr.d?x=1&amp;y=2">',
    '<a title="a>b" href="pr.e">',
    '<a\n  href = "pr&#46;f" rel=nofollow download/>',
    '<a href="x&sol;pr&#x2e;g&eacute;">',
    '<a title=" href=pr.no" data-href="pr.no">',
    '<a href="first" href="second">',
    "<a href=\"it's\"title='\"'>",
    '<a href="">',
    "<a>",
    "<a href>",
    "</a>",
    '<area href="pr.no"><abbr href="pr.no">',
    "<img alt=\"<a href='pr.no'>\">",
    '<p title="<!--">',
    '<!-- <a href="pr.no"> -->',
    "<SCRIPT type=x>'<a href=\"pr.no\"><!--'</script >",
    "<style>/* <a href=pr.no> */</style>",
    ' 1 < 2, it\'s "text" > ',
]


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.lists(st.sampled_from(MARKUP), max_size=12).map("".join),
        min_size=10,
        max_size=20,
    )
)
def test_link_extraction_matches_html_parser(spark, pages):
    pages = [*MARKUP, *pages]
    actual = evaluate(
        spark, lambda page: links.decode_entities(links.hrefs(page)), pages
    )
    assert actual == [AnchorCollector(page).hrefs for page in pages]
