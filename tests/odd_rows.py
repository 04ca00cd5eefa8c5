"""Awkward rows that are added to the smallest catalogue. All of them are made up for the tests."""

from datetime import datetime

JAN_15 = datetime(2024, 1, 15)
JAN_29 = datetime(2024, 1, 29)
FEB_12 = datetime(2024, 2, 12)


def make_line(file_id, line_no, source, snapshot_at, *fields, received_at=None):
    text = "\t".join(fields)
    return (
        file_id,
        line_no,
        f"{source}.tsv",
        snapshot_at,
        received_at or snapshot_at,
        text,
    )


def make_title_line(
    file_id, line_no, snapshot_at, tconst, name, runtime, received_at=None
):
    fields = (tconst, "movie", name, name, "0", "2023", "\\N", runtime, "Drama")
    return make_line(
        file_id, line_no, "title.basics", snapshot_at, *fields, received_at=received_at
    )


EDGE_CASE_ROWS = {
    "name_basics": [
        (None,) * 6,
        ("", "", "", "", "", ""),
        ("nm1", " o'NEIL mcDonald-smith ", "+1950", "\t1990", ",Actor, actor ,", "TT1"),
        ("nm1", "Aa", "2147483648", "-0", "writer,unknown", " \\n "),
        ("nm2", "x" * 501, "1.5", "1e3", "nOnE", None),
        ("nm3", "Unknown", "007", "12\n", "director", "tt1,tt1"),
        ("NM3", "élodie  ДОМ 🎬", None, None, "Unknown", "none"),
    ],
    "title_basics": [
        (None,) * 9,
        ("\\N", "movie", "Marker", "Marker", "0", "2023", None, "0", "Drama"),
        ("tt1", " MOVIE ", "b", "b", "1", "2023", None, "90", "Drama,, Comedy,Drama"),
        ("tt1", "movie", "a", "a", "10", "2023", None, "89", "drama,Unknown"),
        ("tt2", "movie", "None", "y" * 1001, "yes", "-9999", "x", "-5", ",Satire"),
        (
            "tt3",
            "tvSeries",
            "same",
            "same",
            "-10",
            "2023",
            "2024",
            "2147483647",
            "Unknown",
        ),
        ("tt4", None, "same", "same", None, "2023", None, None, " , "),
        (
            "tt" + "5" * 20,
            "movie",
            "long key",
            "long key",
            "0",
            "2023",
            None,
            "30",
            "g" * 101,
        ),
    ],
    "title_akas": [
        (None,) * 8,
        ("tt1", None, "b", "na", "NA", "X", "N/A", "12"),
        ("tt1", None, "b", "na", "NA", "X", "N/A", "12"),
        ("tt1", "01", "none", "unknown", "Unknown", None, None, None),
        ("tt2", "1", "z" * 2001, " zzzz ", "\\N", "", " ", "1"),
        ("tt404", "1", "orphan", "NA", "na", None, None, "0"),
    ],
    "title_crew": [
        (None,) * 3,
        ("tt1", "nm1, NM1,,nm404", "nm1"),
        ("tt2", "nm1,nm3", ",".join(["nm2"] * 100)),
        ("tt3", ",".join(["nm1"] * 51), "Unknown"),
        ("tt404", "nm404,nm1", "NONE"),
    ],
    "title_episode": [
        (None,) * 4,
        ("tt1", None, "1", "1"),
        ("tt1", "tt3", "0", "1"),
        ("tt1", "tt3", "1", "x"),
        ("tt1", "tt3", "1", "x"),
        ("tt4", "tt3", "2", "1"),
        ("tt2", "tt3", "4", "1"),
        ("tt404", "tt3", "1", "1"),
        ("tt404", "tt405", "1", "1"),
        ("tt1", "tt404", "1", "1"),
    ],
    "title_principals": [
        (None,) * 6,
        ("tt1", "1", "nm3", "ACTOR", "N/A", '["A","B"]'),
        ("tt1", "1", "nm3", "ACTOR", "N/A", '["A","B"]'),
        ("tt1", "4294967296", "nm2", "actress", "NULL", '["\\N"]'),
        ("tt2", "9" * 20, "nm3", "actor", "Editor", '["["x"]"]'),
        ("tt3", None, "nm3", "actor", "editor", '["]'),
        ("tt3", "2", "nm1", None, "a|b", ' ["Ren\\u00e9, jr", " ", "\\"Kid\\""] '),
        ("tt3", "3", "nm1", "actor", None, '["a", 1]'),
        ("tt3", "4", "nm1", "self", None, '["a"] and more'),
        ("tt3", "5", "nm1", "self", None, "['a']"),
        ("tt3", "6", "nm1", "self", None, '["a",]'),
        ("tt3", "7", "nm1", "self", None, '[""]'),
        ("tt4", "1", "NM3", "self", None, "[]"),
        ("tt404", "1", "nm404", "actor", None, '["Nobody"]'),
        ("tt404", "1", "nm3", "actor", None, None),
    ],
    "title_ratings": [
        ("tt1", " 10.0 ", "2147483647"),
        ("tt2", "7,5", "2147483647"),
        ("tt3", "+7", "many"),
        (" nOnE ", "5.0", "5"),
        ("tt404", "9.9", "2000000000"),
    ],
    "refresh_lines": [
        make_line(900, 1, "title.crew", JAN_15, "tconst"),
        make_line(901, 2, "title.basics", JAN_15, ""),
        make_title_line(901, 3, JAN_15, "\\N", "no key", "1"),
        make_title_line(901, 4, JAN_15, "tt9", "new", "10"),
        make_title_line(901, 5, JAN_15, "tt9", "New", "9"),
        make_title_line(
            902, 2, JAN_29, "tt9", "renamed", "9", received_at=datetime(2024, 4, 30)
        ),
        make_title_line(903, 2, FEB_12, "tt9", "renamed", "11"),
        make_title_line(904, 2, datetime(2024, 1, 1), "tt8", "too early", "1"),
        make_line(905, 2, "name.basics", JAN_29, "nm1", "\\N", "", "", "", ""),
        make_line(
            906, 2, "title.principals", JAN_15, "tt1", "1", "nm1", "self", "\\N", "\\N"
        ),
        make_line(
            906, 3, "title.principals", JAN_15, "tt1", "x", "nm1", "self", "\\N", "\\N"
        ),
        make_line(
            906, 4, "title.principals", JAN_15, "tt1", "9", "\\N", "self", "\\N", "\\N"
        ),
    ],
    "rating_readings": [
        (None, None, None, None, JAN_15),
        ("tt9", "5.0", "1", datetime(2024, 1, 14, 23, 59, 59, 999_999), JAN_15),
        ("tt9", "5.0", "1", FEB_12, FEB_12),
        ("tt1", "5.0", "7", JAN_15, JAN_15),
        ("tt1", " 5.00", "07", JAN_15, FEB_12),
        ("tt1", "6.0", "7", JAN_15, FEB_12),
        ("tt1", "6.0", None, FEB_12, FEB_12),
        ("tt1", "6.0", "7", None, FEB_12),
    ],
}
