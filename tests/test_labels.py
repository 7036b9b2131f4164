"""Code-label extraction from small hand-written label texts."""

from __future__ import annotations

from arrivalake.operators.labels import extract_code_labels, port_labels, port_state


def lines(spark, text_lines):
    return spark.createDataFrame(list(enumerate(text_lines, start=1)), "line_no bigint, text string")


def test_blocks_quotes_and_comments(spark):
    # a label text made up for the test
    text = [
        "/* header comment */",
        "value cnt",
        " 236 = 'AFGHANISTAN'",
        " 1 = 'COTE D''IVOIRE' ;",
        "value $st",
        " 'AL'='ALABAMA' ;",
        "/* a comment that",
        "   spans lines: 'XX' = 'NOT AN ENTRY'",
        "*/",
        "value $i94prtl",
        "\t'ABC'\t=\t'SOME CITY, ST   '",
        "\t'ABC'\t=\t'COLLAPSED'",
        " 'ZZ' = 'OUTSIDE' /* trailing */",
        ";",
        " 'QQ' = 'AFTER CLOSE'",
    ]
    got = sorted(tuple(r) for r in extract_code_labels(lines(spark, text)).collect())
    assert got == sorted([
        ("cnt", "236", "AFGHANISTAN", 3), ("cnt", "1", "COTE D'IVOIRE", 4), ("st", "AL", "ALABAMA", 6),
        ("i94prtl", "ABC", "SOME CITY, ST", 11), ("i94prtl", "ABC", "COLLAPSED", 12),
        ("i94prtl", "ZZ", "OUTSIDE", 13),
    ])


def test_port_state_uses_latest_label(spark):
    # made-up port labels
    text = ["value $i94prtl", "'AAA' = 'CITY, S1'", "'BBB' = 'NO COMMA'", "'AAA' = 'TOWN,  S2 '", ";"]
    ports = port_labels(extract_code_labels(lines(spark, text)))
    got = dict(ports.select("port", port_state()).collect())
    assert got == {"AAA": "S2", "BBB": None}


def brute_force_labels(rows):
    """Line-by-line reading of the label text with a plain state machine."""
    import re
    out, block, in_comment = [], None, False
    for line_no, text in sorted(rows):
        t = ""
        rest = text
        while rest:
            if in_comment:
                end = rest.find("*/")
                if end < 0:
                    rest = ""
                else:
                    rest, in_comment = rest[end + 2:], False
            else:
                start = rest.find("/*")
                if start < 0:
                    t, rest = t + rest, ""
                else:
                    t, rest, in_comment = t + rest[:start], rest[start + 2:], True
        opener = re.match(r"^\s*value\s+\$?([^\s;]+)", t)
        if opener:
            block = opener.group(1)
            continue
        entry = re.match(r"^\s*(?:'((?:[^']|'')*)'|([^\s=';]+))\s*=\s*'((?:[^']|'')*)'", t)
        if block is not None and entry:
            code = entry.group(2) if entry.group(2) else entry.group(1).replace("''", "'")
            label = entry.group(3).replace("''", "'").strip(" \t")
            out.append((block, code, label, line_no))
        if ";" in re.sub(r"'(?:[^']|'')*'", "", t):
            block = None
    return sorted(out)


def test_label_text_matches_brute_force(spark, sf_mid, odd):
    from arrivalake.sources.raw import RawTables
    for root in (sf_mid, odd):
        lines_df = RawTables(spark, root).label_lines()
        expected = brute_force_labels([tuple(r) for r in lines_df.collect()])
        got = sorted(tuple(r) for r in extract_code_labels(lines_df).collect())
        assert got == expected
        assert len(got) > 500
