"""Generate small test tables consisting mostly of edge cases. All malformed text is synthetic."""

import random
from pathlib import Path

from domewatch.schemas import NUMERIC_COLUMNS, OBSERVATION_COLUMNS
from tests.builders import (
    timestamp_at,
    csv_line,
    make_df_output,
    make_observation,
    free_text,
    top_text,
    write_table,
)


def _parse_choices(*choices: str) -> list[str | None]:
    """Split pipe-delimited strings into values, then append an empty string and None."""
    return [*"|".join(choices).split("|"), "", None]


NUMBERS = _parse_choices(
    "0|1|1.0|1.5|2.25|30|50|99.9|100|150|700|86400|86400.5|1e5|100001|3.0e+02|+.5|5.|-1.00",
    "N/A|1,5|NaN|nan|inf|-Infinity|+INF|1e39|1e999|1e-50|1.5f|2D|1_0|--1|.|e5|16777217",
    " 1.25 |\t2|3\n|٣|  ",
)
TIMES = _parse_choices(
    *(f"2023-03-12 02:{m:02}:{s}" for m in (0, 9, 10, 59) for s in ("00", "45.5")),
    "2023-03-12T03:00:00.000001|2023-03-12 11:59:59.999999|2023-03-12 12:00:00",
    " 2024-02-29 23:59:59 |1969-12-31 23:59:59.25|1500-01-01 00:00:00",
    "2023-02-29 00:00:00|2023-01-01 24:00:00|2023-01-01 00:00:60|2023-13-01 00:00:00",
    "2023-01-01 00:00:00.1234567|2023-01-01 00:00:00Z|2023-01-01 00:00:00\n",
    "0000-01-01 00:00:00|2023-1-1 00:00:00|2023-01-01",
)
TEXTS = _parse_choices(
    "a|A| a |é|é|\U0001f52d|￮| |\t",
    'a,b|say "hi"|back\\|\\"|\\NULL|\\\\NULL|two\nlines|cr\r\nlf|#1|007',
)
CHOICES = {
    "object": TEXTS,
    "title": TEXTS,
    "position": [*TEXTS, "180 60", "10 0", " 5\t42 "],
    "right_ascension": _parse_choices(
        "00:00:00.00|23:59:59.9|0:0:1|00:04:00| 00:40:00 |00:39:59.99999999999999999",
        "12:00:00|24:00:00.00|+01:00:00|01:60:00|01:00:00.|187.7",
    ),
    "declination": _parse_choices(
        "-30:00:00.0|-30:00:00.1|-30:00:50|-00:30:00|-00:00:00|+00:00:10|10:0:0",
        "+90:00:00.0|89:59:40|-90:00:00|90:00:00.1|−12:04:33.1|--1:00:00",
    ),
    "obs_timestamp": TIMES,
    "template_start": [
        "2023-03-12 02:05:00",
        "2023-03-12T02:05:00.0",
        "2023-03-11 00:00:00",
        "?",
    ],
    "release_date": _parse_choices(
        "2024-02-29| 2023-01-31 |2023-02-29|2023-1-1|2023-01-01 x"
    ),
    "program_id": _parse_choices("P1|P2|p1|P1 "),
    "investigators": _parse_choices(
        "A, a; B, b|B, b;A, a ;B, b| ; C, c;; B, b|D, d|d, d; É, e|É, e;\tF|;",
    ),
    "instrument": _parse_choices("CAM|CAM|cam"),
    "category": _parse_choices("SCIENCE|SCIENCE|SCIENCE|SCIENCE|science|CALIB"),
    "obs_type": ["OBJECT", "FLAT,LAMP", "FLAT,LAMP", None],
    "filter": ["G", None],
    "dataset_id": [*(f"D{number}" for number in range(300)), "", None, None, None],
    "obs_id": ["01", "1", None],
    "template_id": ["t", "t", None],
    **dict.fromkeys(NUMERIC_COLUMNS, NUMBERS),
}

TOP_TEXTS = _parse_choices(
    *map(
        top_text,
        "0.0 0.4 2 3.5 9.4 9.5 48.5 49.5 89.5 100.0 .5 7. 050 100.1 1.2.3 .".split(),
    ),
    *map(
        top_text, ["48.5" + "0" * 18 + "1", "49.4" + "9" * 19, "100." + "0" * 19 + "1"]
    ),
    "%Cpu(s): 1 us,\t5%% id\r\n|%Cpu(s): 5 id|x, 20 id %Cpu(s):|%Cpu(s): a, 1 id, 2 id, x id",
    "%Cpu(s): none\n%Cpu(s): a, 3 id|é, 1 id\nñ %Cpu(s):  , 4 idle\n, 9 id",
    "%cpu(s): a, 3 id|%Cpu(s):,\n3 id",
)
FREE_TEXTS = _parse_choices(
    *(
        free_text(100, used)
        for used in (20, 21, 29, 50, 75, 76, 80, 99, 1234, -1, 10**10)
    ),
    *(free_text(total, 2) for total in (3, 0, "1Gi", 2**63, "٣")),
    free_text(2**63 - 1, 2**62),
    free_text(1, 2**63 - 1),
    "x\r\n\t Mem:\t010 9\r\n|x\nMem: 10\n5|x\n\nMem: 10 5|Mem: 10 5",
)
DF_TEXTS = _parse_choices(
    *(
        make_df_output(*usage_pcts)
        for usage_pcts in ([0], [35], [100, 13], [7, "-"], [1000], [])
    ),
    make_df_output(50) + make_df_output(60),
    make_df_output(8) + "/dev/nvme0n1p2 1\n/dev/nvme0n1p3",
    "  /dev/nvme0n1p1\n 1 2 3 4% /\n|x /dev/nvme0 2 3 9%\r\n|/DEV/NVME0 1 2 3 4%",
)
REPLIES = _parse_choices(
    "CPU   7% MEM  45%\n|CPU 100% MEM 1234%|hi\nMEM\t21% CPU\n91% CPU 1%|CPU  10% ME",
    "CPU7% MEM 5|CPU 99999999999% MEM 076%|cpu 5% mem 5%|CPU -1% MEM ٣%|\n",
)


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> None:
    rng = random.Random(seed)

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        return rng.sample(
            rows + rng.sample(rows, len(rows) // 10), len(rows) + len(rows) // 10
        )

    observations = [_random_observation(rng) for _ in range(600)] + [
        (None,) * len(OBSERVATION_COLUMNS)
    ]
    tables = {
        "observations": add_duplicates(observations),
        "observation_lines": _random_observation_lines(
            rng, observations[:60] + [_random_observation(rng) for _ in range(150)]
        ),
        "cluster_masters": [
            (1, "m", "big"),
            (2, " a ", None),
            (3, "m", "big"),
            (5, " ", ""),
        ],
        "cluster_workers": [
            *[
                (1, 1, "a"),
                (1, 2, " b "),
                (1, 3, ""),
                (1, 17, "a"),
                (1, 40, "m"),
                (1, 41, "quiet"),
            ],
            *[(2, 2, "b"), (2, 2**40, "m"), (4, 1, "a"), (5, 1, "  ")],
        ],
        "usage_samples": add_duplicates(
            [_random_sample(rng, sample_id) for sample_id in range(1500)]
        ),
        "usage_replies": add_duplicates(
            [_random_reply(rng, reply_id) for reply_id in range(100)]
        ),
        "disk_reports": add_duplicates(
            [_random_disk_report(rng, report_id) for report_id in range(300)]
        ),
        "integer_values": [
            (value_id, *pair) for value_id, pair in enumerate(_random_integer_rows(rng))
        ],
    }
    for name, rows in tables.items():
        write_table(output_dir / f"{name}.parquet", name, rows)


def _random_observation(rng: random.Random) -> tuple:
    return make_observation(
        **{name: rng.choice(values) for name, values in CHOICES.items()}
    )


def _random_observation_lines(
    rng: random.Random, observations: list[tuple]
) -> list[tuple]:
    complete_lines = [
        csv_line(fields).replace("\r", "").replace("\n", " ") for fields in observations
    ]
    lines = [
        *complete_lines,
        *(line + ",7,spare" for line in complete_lines[:5]),
        *(
            line[: rng.randrange(len(line))].rstrip("\\")
            for line in complete_lines[:30]
        ),
        *[
            "",
            "   ",
            "\t",
            "# note",
            ",".join(OBSERVATION_COLUMNS),
            "," * 31,
            'a"b,c',
            '"a""b",c',
        ],
        *['"a""b,c",d', 'a,"never closed, b', '"",x'],
    ]
    rng.shuffle(lines)
    line_numbers = rng.sample(range(1, 100_000), len(lines))
    file_numbers = rng.choices([-3, 0, 7, 2**40], k=len(lines))
    return [*zip(file_numbers, line_numbers, lines, strict=True), (9, 1, " ")]


def _random_sample(rng: random.Random, sample_id: int) -> tuple:
    # Cover session gaps of exactly five minutes, just over five, and days, plus times near the epoch.
    seconds = (
        rng.choice([0, 0, 60, 420, 785, 3 * 86_400, -1_741_485_570])
        + rng.randrange(26) * 2.5
    )
    latency = rng.choice(
        [*[0.2] * 8, 3.999, 4.0, 8.9, 9.0, -1.0, float("nan"), float("inf"), None]
    )
    return (
        sample_id,
        rng.choice([1, 1, 1, 1, 2, 2, 3, 4, 5]),
        rng.choice(["m", "a", "a", "b", "b", "A", " b "]),
        timestamp_at(seconds),
        latency,
        rng.choice(FREE_TEXTS),
        rng.choice(TOP_TEXTS),
    )


def _random_reply(rng: random.Random, reply_id: int) -> tuple:
    cluster_id = rng.choice([1, 3])
    host = rng.choice("amA")
    return (
        reply_id,
        cluster_id,
        host,
        timestamp_at(rng.randrange(40)),
        rng.choice(REPLIES),
    )


def _random_disk_report(rng: random.Random, report_id: int) -> tuple:
    run_id = rng.randrange(12)
    seconds = run_id % 8 * 20_000 + rng.choice([0, 0, 0.5, 30, 60, 60.000001, 90, 120])
    phase = rng.choice(["before", "before", "after", "after", "After"])
    cluster_id = rng.choice([1, 2])
    host = rng.choice("ac")
    return (
        report_id,
        run_id,
        cluster_id,
        host,
        phase,
        timestamp_at(seconds),
        rng.choice(DF_TEXTS),
    )


def _random_integer_rows(rng: random.Random) -> list[tuple]:
    return [
        *((1, 10**17 + rng.randrange(3)) for _ in range(30)),
        *((None, rng.randrange(-9, 9)) for _ in range(30)),
        *[
            (2, None),
            (3, -(2**63)),
            (3, -(2**63) + 1),
            (4, 2**63 - 1),
            (4, None),
            (5, 0),
            (5, 0),
        ],
    ]
