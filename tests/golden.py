"""A tiny dataset with hand-worked answers (all rows made up for the tests).

Four volunteers a-d, three requests, three cities; as_of = 2024-06-01.
"""

from __future__ import annotations

import datetime as dt

from matchframe.schema import SCHEMAS
from matchframe.tables import Tables

A, B, C, D = "010190-900P", "290200A901C", "010110A9002", "070971-9004"
AS_OF = "2024-06-01"


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def golden_tables(spark) -> Tables:
    rows = {
        "city": [(1, "Alpha", None), (2, "Beta", None), (3, "Gamma", None)],
        "beneficiary": [(1, "Aid One", None, 1), (2, "Aid Two", None, 2), (3, "Idle", None, 3)],
        "request": [
            (1, "first aid needed", 1, 4, 5, ts("2024-06-10 08:00"), ts("2024-06-11 20:00"), ts("2024-06-08 00:00")),
            (2, "work in team needed", 1, 2, 3, ts("2024-06-30 12:00"), ts("2024-08-01 12:00"),
             ts("2024-06-08 09:00")),
            (3, "Food help needed", 2, 1, 1, ts("2024-07-05 10:00"), ts("2024-07-05 11:30"), ts("2024-07-01 00:00")),
        ],
        "skill": [("Cook", None), ("Drive", None), ("Medic", None)],
        "interest": [("FirstAid",), ("FoodHelp",), ("WorkInATeam",)],
        "volunteer": [
            (A, dt.date(1990, 1, 1), 1, "Ada", None, None, 300),
            (B, dt.date(2000, 2, 29), 2, "Bo", None, None, 600),
            (C, dt.date(2010, 1, 1), 3, "Cy", None, None, 1500),
            (D, dt.date(1971, 9, 7), 1, "Di", None, None, None),
        ],
        "volunteer_application": [
            (1, 1, A, ts("2024-05-20 00:00"), True),
            (2, 1, B, ts("2024-05-21 00:00"), True),
            (3, 1, B, ts("2024-05-22 00:00"), True),
            (4, 1, C, ts("2024-05-23 00:00"), False),
            (5, 2, D, ts("2024-04-15 00:00"), True),
            (6, 3, B, ts("2024-05-30 00:00"), True),
        ],
        "request_skill": [(1, "Medic", 2, 2), (1, "Drive", 1, 0), (3, "Cook", 2, 1)],
        "request_location": [(1, 1), (1, 2), (2, 1)],
        "skill_assignment": [(A, "Medic"), (A, "Drive"), (B, "Drive"), (B, "Cook"), (C, "Medic")],
        "volunteer_range": [(A, 1), (B, 1), (B, 2), (C, 3)],
        "interest_assignment": [("FirstAid", A), ("FoodHelp", B), ("WorkInATeam", D)],
    }
    return Tables({n: spark.createDataFrame(r, SCHEMAS[n]) for n, r in rows.items()})
