"""Text-based JSON and number functions are lossless at any size, nesting depth and precision."""

from __future__ import annotations

import json
import random
from decimal import ROUND_HALF_UP, Context, Decimal

from pyspark.sql.functions import col, transform_values

from duebook.functions import json_text as J
from duebook.functions.numbers import whole_number, without_exponent


def evaluate(spark, texts, column_fn) -> list:
    df = spark.createDataFrame(list(enumerate(texts)), "n int, x string")
    return [row[1] for row in sorted(df.select("n", column_fn(col("x"))).collect())]


def random_json_value(rng: random.Random, depth: int) -> object:
    def random_string() -> str:
        return "".join(rng.choices('a ,:"\\/[]{}\né😀', k=rng.randint(0, 4)))

    kind = rng.randrange(4 if depth else 2)
    size = rng.randint(0, 3)
    if kind == 2:
        return [random_json_value(rng, depth - 1) for _ in range(size)]
    if kind == 3:
        return {random_string(): random_json_value(rng, depth - 1) for _ in range(size)}
    return random_string() if kind else rng.choice([None, True, -7, 0.5])


def test_members_match_stdlib_json_and_round_trip(spark):
    rng = random.Random(1)
    values = [
        {f'k"{n}': random_json_value(rng, 7) for n in range(size % 5)}
        for size in range(400)
    ]
    texts = [json.dumps(value, indent=rng.choice([None, 1])) for value in values]

    def to_text(value: object) -> str | None:
        compact_json = json.dumps(value, separators=(",", ":"), ensure_ascii=False)
        return value if value is None or isinstance(value, str) else compact_json

    actual = evaluate(
        spark, texts, lambda x: transform_values(J.members(x), lambda _, v: J.text(v))
    )
    assert actual == [
        {name: to_text(item) for name, item in value.items()} for value in values
    ]
    assert (
        list(
            map(
                json.loads,
                evaluate(spark, texts, lambda x: J.to_json_object(J.members(x))),
            )
        )
        == values
    )


def test_members_preserve_number_formatting_and_keep_last_duplicate_key(spark):
    [actual] = evaluate(
        spark, [' {"a": 1, "b": [ 10.00, 1e400 ], "a": -0.0} '], J.members
    )
    assert actual == {"a": "-0.0", "b": "[ 10.00, 1e400 ]"}


def test_expands_scientific_notation_without_precision_loss(spark):
    mantissas = ("1", "-1.2", "+0.05", "120.50", ".5", "7.", "0")
    numbers = [
        f"{n}{e}" for n in mantissas for e in ("e0", "E1", "e+7", "e-1", "E-12", "e400")
    ]
    actual = evaluate(spark, numbers, without_exponent)
    assert [Decimal(text) for text in actual] == [Decimal(number) for number in numbers]
    assert not any("e" in text.lower() or text.endswith(".") for text in actual)
    passthrough_values = ["10.00", "e5", "1e", "see 1e5", "", None]
    assert evaluate(spark, passthrough_values, without_exponent) == passthrough_values


def test_whole_number_avoids_double_rounding_at_any_magnitude(spark):
    numbers = [
        "9.5",
        "-0.5",
        " 14.5 ",
        "10.4" + "9" * 50,
        "1e21",
        "1e400",
        "1.45e1",
        "3e-400",
    ]
    numbers += [
        "9" * 37 + ".5",
        "9" * 60 + ".5",
        "-" + "1299" * 12 + ".51",
        "7" * 45 + ".49",
    ]
    decimal_context = Context(prec=500, rounding=ROUND_HALF_UP)
    expected = [
        f"{decimal_context.quantize(Decimal(number), 1):f}" for number in numbers
    ]
    assert evaluate(spark, numbers, whole_number) == expected
    assert (
        evaluate(spark, ["ten", "", "true", "NaN", "1.2.3", None], whole_number)
        == [None] * 6
    )
