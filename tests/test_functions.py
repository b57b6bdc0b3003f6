"""Edge-case tests for the column functions, using synthetic values."""

from datetime import datetime

from pyspark.sql.functions import col, lit, struct

from tallytrace.functions import messages, names, parsing


def assert_expression_results(spark, expression, expected: dict) -> None:
    df = spark.createDataFrame([(text,) for text in expected], "mensagem string")
    assert dict(df.select("mensagem", expression).collect()) == expected


def test_integer_parsing_requires_ascii_digits_in_int32_range(spark):
    valid_cases = {
        "7": 7,
        " 0007 ": 7,
        "+7": 7,
        "-2147483648": -(2**31),
        "2147483647": 2**31 - 1,
        "0" * 30 + "1": 1,
    }
    invalid_inputs = [
        None,
        "",
        " ",
        "+",
        "2147483648",
        "1.0",
        "1e2",
        "1 1",
        "\t7",
        "7\n",
        "٧",
        "N/D",
    ]
    assert_expression_results(
        spark, parsing.integer("mensagem"), valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_timestamp_parsing_requires_exact_format_and_valid_datetime(spark):
    valid_cases = {
        "29/02/2024 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "06/10/2024 02:30:00": datetime(2024, 10, 6, 2, 30),
        "10/10/1582 00:00:00": datetime(1582, 10, 10),
    }
    invalid_inputs = [
        None,
        "29/02/2023 00:00:00",
        "01/13/2024 00:00:00",
        "00/10/2024 00:00:00",
        "27/10/0000 00:00:00",
        "27/10/2024 24:00:00",
        "27/10/2024 08:60:00",
        "27/10/2024 23:59:60",
        "7/10/2024 08:00:00",
        "27/10/2024 08:00:00\n",
        "2024-10-27 08:00:00",
    ]
    assert_expression_results(
        spark,
        parsing.parse_log_timestamp("mensagem"),
        valid_cases | dict.fromkeys(invalid_inputs),
    )
    expected_hours = {
        text: timestamp.replace(minute=0, second=0)
        for text, timestamp in valid_cases.items()
    }
    assert_expression_results(
        spark,
        parsing.parse_log_timestamp(parsing.truncate_text_to_hour("mensagem")),
        expected_hours | dict.fromkeys(invalid_inputs),
    )


def test_timestamp_arithmetic_ignores_session_time_zone_dst(spark):
    timestamp = parsing.parse_log_timestamp("mensagem")
    seconds_since_1am = parsing.seconds_between(
        parsing.parse_log_timestamp(lit("06/10/2024 01:00:00")), timestamp
    )
    assert_expression_results(
        spark,
        seconds_since_1am,
        {"06/10/2024 04:00:00": 10800, "06/10/2024 00:59:55": -5},
    )
    assert_expression_results(
        spark,
        parsing.truncate_to_hour(timestamp),
        {"06/10/2024 02:30:09": datetime(2024, 10, 6, 2)},
    )
    assert_expression_results(
        spark, parsing.second_of_day(timestamp), {"06/10/2024 02:30:09": 9009}
    )


def test_header_value_extracts_text_between_first_two_colons(spark):
    expected = {
        "Zona Eleitoral: 0007": "0007",
        "Zona Eleitoral:\xa0 7 a\t: conferido": "7 a",
        "Zona Eleitoral:": "",
        "Zona Eleitoral:  ": "",
        "ZONA ELEITORAL: 7": None,
        " Zona Eleitoral: 7": None,
        None: None,
    }
    assert_expression_results(spark, messages.header_value("zona"), expected)


def test_message_template_masks_numbers_and_drops_values(spark):
    expected = {
        "vez 12 de 4": "vez # de #",
        "Erro 7: código 9": "Erro #",
        ":": "",
        None: None,
    }
    assert_expression_results(spark, messages.message_template(), expected)


def test_file_and_folder_name_parsing(spark):
    folder = names.parse_folder("mensagem")
    parts = struct(
        folder,
        names.parse_year(folder),
        names.parse_turn(folder),
        names.parse_state(folder),
    )
    assert_expression_results(
        spark,
        parts,
        {
            "x_12024_2t_CEX_2022_1t_AC": ("2024_2t_CE", 2024, 2, "CE"),
            "2024_2t_ce": (None,) * 4,
        },
    )
    assert_expression_results(
        spark,
        names.base_name("mensagem"),
        {"a.b/c.1.jez": "c", ".jez": "", "plain": "plain", "a/": ""},
    )
    assert_expression_results(
        spark,
        names.linked_file_name("mensagem"),
        {"/a/b.zip?c=/d#e": "b.zip", "b.zip#x?y/z": "b.zip"},
    )
    expected_issue_times = {
        "CESP_1t_CE_061020241406.zip": datetime(2024, 10, 6, 14, 6),
        "1_311120241406": None,
        "x.zip": None,
    }
    assert_expression_results(
        spark, names.parse_issue_time("mensagem"), expected_issue_times
    )


def test_package_numbers_are_zero_padded_but_not_truncated(spark):
    name = names.package_name(lit("2024_2t_CE"), col("mensagem").cast("bigint"))
    assert_expression_results(
        spark, name, {"1": "2024_2t_CE_A0001", "12345": "2024_2t_CE_A12345"}
    )
