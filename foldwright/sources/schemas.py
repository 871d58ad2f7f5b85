"""Schemas of all input tables, with columns in storage order."""

from __future__ import annotations

from collections.abc import Mapping

from foldwright.functions.sql_text import quoted

Schema = Mapping[str, str]


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark's readers."""
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in schema.items())


def numbered_columns(prefix: str, count: int) -> list[str]:
    """Return the column names ``<prefix>1`` through ``<prefix><count>``."""
    return [f"{prefix}{number}" for number in range(1, count + 1)]


def _drop_label(schema: Schema, label_col: str) -> Schema:
    return {name: dtype for name, dtype in schema.items() if name != label_col}


def _policy_columns(
    group: str, first: int, last: int, suffix: str = "", kind: str = "int"
) -> Schema:
    return {
        f"ps_{group}_{number:02d}{suffix}": kind for number in range(first, last + 1)
    }


PASSENGER_SCHEMA = {
    "passengerid": "bigint",
    "survived": "int",
    "pclass": "int",
    "name": "string",
    "sex": "string",
    "age": "double",
    "sibsp": "int",
    "parch": "int",
    "ticket": "string",
    "fare": "double",
    "cabin": "string",
    "embarked": "string",
}

POLICY_FEATURES = {
    "ps_ind_01": "int",
    "ps_ind_02_cat": "int",
    "ps_ind_03": "int",
    **_policy_columns("ind", 4, 5, "_cat"),
    **_policy_columns("ind", 6, 13, "_bin"),
    **_policy_columns("ind", 14, 15),
    **_policy_columns("ind", 16, 18, "_bin"),
    **_policy_columns("reg", 1, 3, kind="double"),
    **_policy_columns("car", 1, 11, "_cat"),
    "ps_car_11": "int",
    **_policy_columns("car", 12, 15, kind="double"),
    **_policy_columns("calc", 1, 3, kind="double"),
    **_policy_columns("calc", 4, 14),
    **_policy_columns("calc", 15, 20, "_bin"),
}
POLICY_SCHEMA = {"id": "bigint", "target": "int", **POLICY_FEATURES}

# Groups of binary indicator columns in the member tables; usually one flag per group is set.
FLAG_FAMILIES = {
    "wall": [
        "paredblolad",
        "paredzocalo",
        "paredpreb",
        "pareddes",
        "paredmad",
        "paredzinc",
        "paredfibras",
        "paredother",
    ],
    "floor": [
        "pisomoscer",
        "pisocemento",
        "pisoother",
        "pisonatur",
        "pisonotiene",
        "pisomadera",
    ],
    "roof": ["techozinc", "techoentrepiso", "techocane", "techootro"],
    "water": ["abastaguadentro", "abastaguafuera", "abastaguano"],
    "power": ["public", "planpri", "noelec", "coopele"],
    "toilet": ["sanitario1", "sanitario2", "sanitario3", "sanitario5", "sanitario6"],
    "fuel": numbered_columns("energcocinar", 4),
    "rubbish": numbered_columns("elimbasu", 6),
    "wall_state": numbered_columns("epared", 3),
    "roof_state": numbered_columns("etecho", 3),
    "floor_state": numbered_columns("eviv", 3),
    "civil_status": numbered_columns("estadocivil", 7),
    "relation": numbered_columns("parentesco", 12),
    "education": numbered_columns("instlevel", 9),
    "tenure": numbered_columns("tipovivi", 5),
    "region": numbered_columns("lugar", 6),
    "area": numbered_columns("area", 2),
}

# Head counts of males (h), females (m) and both (t): under twelve, twelve and over, and total.
HEADCOUNT_COLUMNS = [
    *numbered_columns("r4h", 3),
    *numbered_columns("r4m", 3),
    *numbered_columns("r4t", 3),
]

SQUARED_COLUMNS = [
    "sqbescolari",
    "sqbage",
    "sqbhogar_total",
    "sqbedjefe",
    "sqbhogar_nin",
    "sqbovercrowding",
    "sqbdependency",
    "sqbmeaned",
    "agesq",
]


def get_flag_columns(*families: str) -> list[str]:
    """Return the flag column names of the given families, in order."""
    return [name for family in families for name in FLAG_FAMILIES[family]]


_MEMBER_COLUMNS = [
    "id",
    "v2a1",
    "hacdor",
    "rooms",
    "hacapo",
    "v14a",
    "refrig",
    "v18q",
    "v18q1",
    *HEADCOUNT_COLUMNS,
    "tamhog",
    "tamviv",
    "escolari",
    "rez_esc",
    "hhsize",
    *get_flag_columns("wall", "floor", "roof"),
    "cielorazo",
    *get_flag_columns(
        "water",
        "power",
        "toilet",
        "fuel",
        "rubbish",
        "wall_state",
        "roof_state",
        "floor_state",
    ),
    "dis",
    "male",
    "female",
    *get_flag_columns("civil_status", "relation"),
    "idhogar",
    "hogar_nin",
    "hogar_adul",
    "hogar_mayor",
    "hogar_total",
    "dependency",
    "edjefe",
    "edjefa",
    "meaneduc",
    *get_flag_columns("education"),
    "bedrooms",
    "overcrowding",
    *get_flag_columns("tenure"),
    "computer",
    "television",
    "mobilephone",
    "qmobilephone",
    *get_flag_columns("region", "area"),
    "age",
    *SQUARED_COLUMNS,
    "target",
]
_MEMBER_STRING_COLUMNS = ["id", "idhogar", "dependency", "edjefe", "edjefa"]
_MEMBER_DOUBLE_COLUMNS = [
    "v2a1",
    "v18q1",
    "rez_esc",
    "meaneduc",
    "overcrowding",
    "sqbovercrowding",
    "sqbdependency",
    "sqbmeaned",
]
MEMBER_SCHEMA = {
    **dict.fromkeys(_MEMBER_COLUMNS, "int"),
    **dict.fromkeys(_MEMBER_STRING_COLUMNS, "string"),
    **dict.fromkeys(_MEMBER_DOUBLE_COLUMNS, "double"),
}

TABLE_SCHEMAS: Mapping[str, Schema] = {
    "passengers_train": PASSENGER_SCHEMA,
    "passengers_test": _drop_label(PASSENGER_SCHEMA, "survived"),
    "passenger_lines": {
        "line_id": "bigint",
        "file_name": "string",
        "line_no": "int",
        "raw_line": "string",
        "exported_at": "timestamp",
    },
    "policies_train": POLICY_SCHEMA,
    "policies_test": _drop_label(POLICY_SCHEMA, "target"),
    "members_train": MEMBER_SCHEMA,
    "members_test": _drop_label(MEMBER_SCHEMA, "target"),
    "codebook": {"variable_name": "string", "variable_description": "string"},
    "radar_scenes": {
        "scene_id": "bigint",
        "band_1": "array<float>",
        "band_2": "array<float>",
        "is_iceberg": "int",
    },
    "digit_images": {
        "image_id": "bigint",
        "split": "string",
        "label": "int",
        "pixels": "array<int>",
    },
    "network_weights": {
        "tensor": "string",
        "shape": "array<int>",
        "weights": "array<float>",
    },
    "prediction_log": {
        "case_id": "bigint",
        "task": "string",
        "model": "string",
        "epoch": "int",
        "split": "string",
        "truth": "int",
        "scores": "array<double>",
        "logged_at": "timestamp",
    },
}
