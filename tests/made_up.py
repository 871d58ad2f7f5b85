"""Small synthetic input tables for the tests. All people, policies, images and malformed lines are fictional.

Labels follow simple known rules that a working model must learn. Each table also includes a hot key and
edge cases: nulls, duplicates, ties, values on bucket boundaries and unusual strings.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from foldwright.sources.schemas import (
    FLAG_FAMILIES,
    HEADCOUNT_COLUMNS,
    MEMBER_SCHEMA,
    POLICY_FEATURES,
    TABLE_SCHEMAS,
)

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<int>": pa.list_(pa.int32()),
    "array<float>": pa.list_(pa.float32()),
    "array<double>": pa.list_(pa.float64()),
}
START_TIME = datetime(2025, 3, 1, tzinfo=timezone.utc)
HEADER = (
    "PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked"
)


def write(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write rows to a single Parquet file using the table's declared schema."""
    schema = pa.schema(
        [
            (name, _ARROW_TYPES[dtype])
            for name, dtype in TABLE_SCHEMAS[table_name].items()
        ]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_all_tables(output_dir: Path) -> None:
    training_policies = make_policies(3000, seed=3)
    tables = {
        "passengers_train": make_passengers(403, seed=1),
        "passengers_test": make_passengers(120, seed=2),
        "passenger_lines": passenger_lines(),
        "policies_train": training_policies
        + training_policies[:20]
        + training_policies[:1] * 900,
        "policies_test": [
            {**policy, "ps_car_04_cat": policy["id"] % 12}
            for policy in make_policies(200, seed=4)
        ],
        "members_train": make_members(160, seed=5),
        "members_test": [{**member, "dis": 0} for member in make_members(40, seed=6)],
        "codebook": make_codebook(),
        "radar_scenes": radar_scenes(),
        "digit_images": digit_images(),
        "network_weights": network_weights(),
        "prediction_log": prediction_log(),
    }
    for table_name, rows in tables.items():
        write(output_dir / f"{table_name}.parquet", table_name, rows)
    for table_name, columns in make_shop_tables().items():
        pq.write_table(pa.table(columns), output_dir / f"{table_name}.parquet")


def make_shop_tables() -> dict[str, dict[str, list]]:
    """Generate two tables and their ID lists, including nulls, hot keys and unmatched IDs."""
    order_keys = [None, 9999, *range(300), *[5] * 200]
    return_flags = ["R", "R", *["R", "r", "R ", None, "N"] * 100]
    return {
        "orders": {
            "o_orderkey": list(range(-5, 400)),
            "o_totalprice": [None, 1.5, 2.5] * 135,
        },
        "lineitem": {"l_orderkey": order_keys, "l_returnflag": return_flags},
        "customer": {"c_custkey": list(range(50)), "c_name": ["", None] * 25},
        "events": {"user_id": [None, None, *range(20, 900, 3), *[20] * 90]},
    }


_EDGE_CASE_PASSENGERS = [
    {
        "name": "No Title Or Comma",
        "ticket": "12345\n",
        "cabin": "",
        "embarked": None,
        "age": None,
    },
    {
        "name": "Vale, the Countess. of Nowhere",
        "ticket": "",
        "cabin": "𠮷12",
        "embarked": "s",
        "fare": None,
    },
    {
        "name": "Åsk,Mrs.Bo, Jr.",
        "ticket": " ./ ",
        "sex": "Female",
        "fare": 0.0,
        "age": 16.0,
    },
    {
        "name": "Ott,  mr . Ed",
        "ticket": "a/5 7",
        "embarked": "",
        "fare": -3.5,
        "age": 64.0,
    },
    {
        "name": "Q" * 3000 + ", Dr. Long",
        "ticket": "`${x}' \\ 1",
        "embarked": "All",
        "fare": 7.91,
        "age": None,
    },
    {
        "name": "",
        "ticket": "１２３",
        "fare": 14.454,
        "age": 0.42,
        "sibsp": 9,
        "parch": 8,
    },
    {"name": "St. Eel, Rev.\tJo", "fare": 900.0, "age": 140.0, "sibsp": 8, "parch": 9},
    {"name": "Uno, Zzz. Rare", "fare": 31.0, "age": None, "sibsp": 7, "parch": 7},
]


def make_passengers(num_rows: int, seed: int) -> list[dict]:
    """Generate passengers where women and first-class children mostly survive.

    A third of the rows are duplicates apart from their ID and label.
    """
    rng, rows = np.random.default_rng(seed), []
    for i in range(num_rows):
        is_duplicate = i % 3 == 0
        is_female = not is_duplicate and rng.random() < 0.55
        pclass = 3 if is_duplicate else int(rng.integers(1, 4))
        age = 30.0 if is_duplicate else float(rng.integers(2, 140)) / 2
        title = (
            rng.choice(["Miss", "Mrs", "Mme"])
            if is_female
            else "Master" if age < 13 else "Mr"
        )
        likely_survivor = is_female or (pclass == 1 and age < 16)
        rows.append(
            {
                "passengerid": 7 * i - 50,
                "survived": int(rng.random() < (0.9 if likely_survivor else 0.1)),
                "pclass": pclass,
                "name": f"Family{0 if is_duplicate else i}, {title}. Given",
                "sex": "female" if is_female else "male",
                "age": age if is_duplicate or rng.random() > 0.2 else None,
                "sibsp": 0 if is_duplicate else int(rng.poisson(0.7)),
                "parch": 0 if is_duplicate else int(rng.poisson(0.4)),
                "ticket": (
                    "CHARTER"
                    if is_duplicate
                    else rng.choice(["", "A/5. ", "PC "]) + str(rng.integers(100, 160))
                ),
                "fare": (
                    8.0
                    if is_duplicate
                    else round(float(rng.lognormal(5 - pclass, 0.5)), 2)
                ),
                "cabin": f"{rng.choice(list('ABC'))}{i}" if pclass == 1 else None,
                "embarked": "S" if is_duplicate else rng.choice(list("SCQ")),
            }
        )
    for index, edge_case in enumerate(_EDGE_CASE_PASSENGERS):
        rows[3 * index + 1] |= edge_case
    rows[-1]["passengerid"] = 2**62
    return [rows[index] for index in rng.permutation(num_rows)]


def passenger_lines() -> list[dict]:
    """Generate raw lines for three CSV files. The second has an invalid header, and the last was exported first."""
    csv_files = [
        [
            HEADER,
            '1,1,3,"Ash, Mr. Al ""Ace""",male,22,1,0,A/5 1,7.25,,S',
            '2,,1," Bay , Miss. Ü\\",female,"38.50",0,0,"",71.2833,C85 C86,C',
            "3,0,2,No Quotes,male,,0,0,9,-0.5,,",
            "3,1,2,Corrected In The Same File,male,40,0,0,9,8,,",
            '-4,0,3,"' + 'x""' * 3000 + '",male,007,0,0,1,1,"""",Q',
            "",
            " ",
            '5,0,3,"Unclosed, Mr. Q,male,1,0,0,1,1,,S',
            '6,0,3,Stray " quote,male,1,0,0,1,1,,S',
            '6,0,3,"Text" after,male,1,0,0,1,1,,S',
            "7,0,3,Short,male",
            "8,0,3,Long,male,1,0,0,1,1,,S,extra",
        ],
        [
            "Id,Name",
            "9,0,3,Word,male,unknown,0,0,1,1,,S",
            "10,0,3.0,Decimal Class,male,1,0,0,1,1,,S",
            "11,0,3,Exponent,male,1e1,0,0,1,1.,,S",
            "12,0,3,Padded,male, 1,0,0,1,+1,,S",
            "13,1234567890,3,Ten Digits,male,1,0,0,1,1,,S",
            "1234567890123456789,0,3,Nineteen Digits,male,1,0,0,1,1,,S",
            ",0,3,No Id,male,1,0,0,1,1,,S",
            '"",x,3,No Id And A Word,male,1,0,0,1,1,,S',
            ",,,,,,,,,,,",
            "1,,3,Newer Without Label,male,,1,0,1,7.25,,",
        ],
        [
            HEADER,
            "1,0,1,Older But Late,male,60,0,0,2,80,,C",
            "14,1,1,Only Here,female,5,0,1,2,80,,C",
        ],
    ]
    rows = [
        {
            "file_name": f"list{i}.csv",
            "line_no": line_no,
            "raw_line": line,
            "exported_at": START_TIME + timedelta(day),
        }
        for i, (day, lines) in enumerate(zip([2, 2, 0], csv_files))
        for line_no, line in enumerate(lines, 1)
    ]
    return [{"line_id": line_id, **row} for line_id, row in enumerate(rows)]


def make_policies(num_rows: int, seed: int) -> list[dict]:
    """Generate policies whose claim probability increases with ps_car_13 and ps_reg_03.

    One column is constant and another contains only the missing-value sentinel (-1).
    """
    rng, columns = np.random.default_rng(seed), {}
    for name, dtype in POLICY_FEATURES.items():
        values = rng.integers(0, 2 if name.endswith("_bin") else 4, num_rows)
        values = rng.integers(0, 20, num_rows) / 20 if dtype == "double" else values
        missing_rate = {"ps_car_03_cat": 0.7, "ps_car_05_cat": 0.45}.get(
            name, 0 if name.endswith("_bin") else 0.03
        )
        columns[name] = np.where(rng.random(num_rows) < missing_rate, -1, values)
    columns["ps_car_11_cat"] = np.where(
        rng.random(num_rows) < 0.35, 7, rng.integers(-1, 15 * seed, num_rows)
    )
    columns["ps_car_13"] = rng.random(num_rows)
    columns["ps_calc_01"], columns["ps_calc_14"] = np.full(num_rows, 0.1), np.full(
        num_rows, -1
    )
    columns["ps_ind_10_bin"] = (np.arange(num_rows) % 400 == 0).astype(int)
    columns["ps_car_14"][:3] = -2.5
    log_odds = 5 * columns["ps_car_13"] + 3 * columns["ps_reg_03"] - 7.8
    columns["target"] = (rng.random(num_rows) < 1 / (1 + np.exp(-log_odds))).astype(int)
    columns["id"] = 3 * np.arange(num_rows) - 31
    return pa.table(columns).to_pylist()


def make_members(num_households: int, seed: int) -> list[dict]:
    """Generate household members whose target correlates with the number of rooms.

    One household contains about a third of the members; some households have no head or two heads.
    """
    rng, rows = np.random.default_rng(seed), []

    def sample_one_hot_flags(families: list[str]) -> dict:
        choices = {
            family: rng.integers(-1, len(FLAG_FAMILIES[family])) for family in families
        }
        return {
            name: int(i == choice)
            for f, choice in choices.items()
            for i, name in enumerate(FLAG_FAMILIES[f])
        }

    count_cols = [
        *HEADCOUNT_COLUMNS,
        "hogar_nin",
        "hogar_adul",
        "hogar_mayor",
        "hogar_total",
        "hhsize",
        "tamhog",
        "tamviv",
    ]
    text_values = ["yes", "no", "6", "2.5", "Yes", " 3", ".5", "7\n", ""]
    for household in range(num_households):
        target = int(rng.integers(1, 5))
        shared = {
            name: int(rng.integers(2)) for name in MEMBER_SCHEMA
        } | sample_one_hot_flags(list(FLAG_FAMILIES))
        shared |= {name: int(rng.integers(4)) for name in count_cols}
        shared |= {
            name: rng.choice(text_values) for name in ("edjefe", "edjefa", "dependency")
        }
        shared |= {
            "target": target,
            "rooms": 2 * target + int(rng.integers(2)),
            "overcrowding": 0.1,
            "hacapo": 1,
        }
        shared["sqbdependency"] = rng.choice([-1.0, 0.0, 0.25])
        shared["idhogar"] = f"{'hH'[household % 2]}{household // 2}"
        shared |= {
            name: rng.choice([None, None, 0.0, 1.1, 250.0])
            for name in ("v2a1", "v18q1", "meaneduc")
        }
        for i in range(num_households if household == 0 else int(rng.integers(1, 4))):
            member = sample_one_hot_flags(
                ["civil_status", "relation", "education"]
                + ["region"] * (household % 9 == 0)
            )
            member |= {
                "age": int(rng.integers(0, 9)) * 9,
                "escolari": int(rng.integers(12)),
            }
            member |= {"parentesco1": int(i < {3: 0, 4: 2}.get(household % 20, 1))}
            rows.append(
                shared
                | member
                | {"id": f"ID_{household}_{i}", "rez_esc": rng.choice([None, 1.0, 3.0])}
            )
    rows[-1] |= dict.fromkeys(FLAG_FAMILIES["wall"] + FLAG_FAMILIES["roof"], 1)
    return rows


def make_codebook() -> list[dict]:
    entries = [
        ("V2A1", "rent"),
        ("v2a1", "Rent, é"),
        ("v2a1", "rent"),
        ("rooms ", "x"),
        ("age", None),
        ("zz", "y"),
    ]
    return [
        {"variable_name": name, "variable_description": description}
        for name, description in entries
    ]


def radar_scenes(num_scenes: int = 64) -> list[dict]:
    """Generate radar scenes with a bright patch in both bands for ships and only in the first band for icebergs."""
    rng, rows = np.random.default_rng(7), []
    for scene_id in range(num_scenes):
        bands = rng.normal(-25, 1, (2, 75, 75)).round(1)
        is_iceberg = scene_id % 2
        row, column = rng.integers(10, 55, 2)
        bands[: 2 - is_iceberg, row : row + 9, column : column + 9] += 20
        band_1, band_2 = bands.reshape(2, -1).tolist()
        label = is_iceberg if scene_id > 9 else None
        rows.append(
            {
                "scene_id": scene_id,
                "band_1": band_1,
                "band_2": band_2,
                "is_iceberg": label,
            }
        )
    valid_row = rows[-1]
    overrides = [
        {"band_1": None},
        {"band_2": band_2[:100]},
        {"band_1": [None, *band_1[1:]]},
        {"band_2": []},
    ]
    return rows + [
        {**valid_row, **override, "scene_id": 100 + i}
        for i, override in enumerate([*overrides, {}])
    ]


def digit_images(num_images: int = 480) -> list[dict]:
    """Generate images of a bright bar on low-intensity noise, with a different vertical position for each digit."""
    rng, rows = np.random.default_rng(8), []
    for image_id in range(num_images):
        label = int(rng.integers(10))
        image = rng.integers(0, 30, (28, 28))
        image[4 + 2 * label : 6 + 2 * label, rng.integers(2, 6) : 14 + label] = 255
        split = "test" if image_id % 6 == 0 else "train"
        rows.append(
            {
                "image_id": image_id,
                "split": split,
                "label": label,
                "pixels": image.ravel().tolist(),
            }
        )
    overrides = [
        {"pixels": pixels}
        for pixels in (None, [1] * 783, [None] + [1] * 783, [0] * 784)
    ]
    overrides += [{"label": None}, {}]
    edge_cases = [
        {**original, **override} for original in rows[:2] for override in overrides
    ]
    return rows + [{**row, "image_id": 1000 + i} for i, row in enumerate(edge_cases)]


def network_weights() -> list[dict]:
    rng, rows = np.random.default_rng(9), []
    layers = {"conv1": (16, 1, 5, 5), "conv2": (32, 16, 5, 5), "conv3": (64, 32, 5, 5)}
    layers |= {"dense1": (100, 576), "dense2": (10, 100)}
    for layer, weight_shape in layers.items():
        for name, shape in (
            (f"{layer}_weight", weight_shape),
            (f"{layer}_bias", weight_shape[:1]),
        ):
            rows.append(
                {
                    "tensor": name,
                    "shape": shape,
                    "weights": rng.normal(0, 0.08, shape).ravel().tolist(),
                }
            )
    return rows


def prediction_log() -> list[dict]:
    """Generate a prediction log with rounded scores that include ties, 0 and 1.

    The log also has missing data, duplicate rows, a constant model and a perfect model.
    """
    rng, rows = np.random.default_rng(10), []
    tasks = {
        "two/way %": (2, ["a", "B", "constant", "perfect"], [1]),
        "long": (2, ["a"], [1, 2, *range(4, 12)]),
    }
    for i, (task, (num_classes, models, epochs)) in enumerate(
        (tasks | {"many": (4, ["a", "b"], [1, 2])}).items()
    ):
        for case_id in range(1000 * i, 1000 * i + 60):
            true_class = int(rng.integers(min(num_classes, 3)))
            split = "valid" if case_id % 2 else "train"
            label = {0: None, 1: num_classes, 2: -1}.get(case_id % 25, true_class)
            for model, epoch in (
                (model, epoch)
                for model in models
                for epoch in epochs
                if rng.random() > 0.1
            ):
                one_hot = np.arange(num_classes) == true_class
                scores = rng.dirichlet(0.6 + one_hot * 2 / (1 + abs(epoch - 3))).round(
                    1
                )
                scores = {
                    "constant": np.full(num_classes, 0.5),
                    "perfect": abs(one_hot - 0.0000405),
                }.get(model, scores)
                row = {
                    "case_id": case_id,
                    "task": task,
                    "model": model,
                    "epoch": epoch,
                    "split": split,
                    "truth": label,
                }
                rows.append(
                    row
                    | {
                        "scores": scores.tolist() if rng.random() > 0.05 else None,
                        "logged_at": START_TIME,
                    }
                )
    return rows + rows[::7] + rows[20:21] * 400
