"""A small landing folder written by the tests; every value in it is made up for the tests."""

from __future__ import annotations

import json
import os

USER_A, USER_B = 101, 102
DEV_A, DEV_B = 9001, 9002
T0 = 1_764_590_400  # 2025-12-01 12:00:00 UTC


def _write(path: str, text: str) -> None:
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def env(key, topic, partition, offset, ts, payload) -> str:
    value = payload if isinstance(payload, str) else json.dumps(payload)
    return json.dumps({"key": key, "value": value, "topic": topic, "partition": partition, "offset": offset,
                       "timestamp": ts})


def profile(uid, kind, ts, last):
    return {"user_id": uid, "update_type": kind, "timestamp": ts, "dob": "05/06/1990", "sex": "F",
            "gender": "female", "first_name": "Test", "last_name": last,
            "address": {"street_address": "1 Way", "city": "Town", "state": "WA", "zip": 98001}}


def files() -> dict[str, str]:
    """File name -> content, in arrival (name) order."""
    out = {}
    out["20251201-registered_users-0.csv"] = (
        "user_id,device_id,mac_address,registration_timestamp\n"
        f"{USER_A},{DEV_A},AA:BB:CC:00:00:01,{T0 - 86400}\n"
        f" {USER_B} ,{DEV_B},aa:bb:cc:00:00:02,{T0 - 3600}.5\n"
        f",{DEV_B},aa:bb:cc:00:00:03,n/a\n"
    )
    out["20251201-gym_logins-0.csv"] = (
        "mac_address,gym,login,logout\n"
        f"aa:bb:cc:00:00:01,5,{T0},{T0 + 5400}\n"
        f"AA:BB:CC:00:00:02,6,{T0},{T0 + 5400}\n"
        f"aa:bb:cc:00:00:01,5,{T0 + 7200},\n"
    )
    out["20251201-c0_user_info.json"] = "\n".join([
        env(str(USER_A), "user_info", 0, 0, T0, profile(USER_A, "new", T0 + 0.25, "First")),
        env(str(USER_B), "user_info", 0, 1, T0, profile(USER_B, "new", T0 + 0.5, "Bee")),
    ]) + "\n"
    out["20251201-c0_workout.json"] = "\n".join([
        env(str(USER_A), "workout", 1, 0, T0 + 600, {"user_id": USER_A, "workout_id": 1, "timestamp": T0 + 600.5,
                                                     "action": "start", "session_id": 1}),
        env(str(USER_A), "workout", 1, 1, T0 + 2400, {"user_id": USER_A, "workout_id": 1, "timestamp": T0 + 2400.0,
                                                      "action": "stop", "session_id": 1}),
    ]) + "\n"
    out["20251201-c0_bpm.json"] = "\n".join(
        [env(str(DEV_A), "bpm", 2, i, T0 + 600 + 60 * i,
             {"device_id": DEV_A, "time": T0 + 600 + 60 * i, "heartrate": 100.0 + i}) for i in range(40)]
        + [env(str(DEV_A), "bpm", 2, 40, T0, '{"device_id": 9001, "ti')]
    ) + "\n"
    out["20251201-date-lookup.json"] = json.dumps(
        {"date": "2025-12-01", "week": "49", "year": "2025", "month": "12", "dayofweek": "2", "dayofmonth": "1",
         "dayofyear": "335", "week_part": "2025-49"}) + "\n"
    # Second delivery: a profile update, a late older profile event and a replayed reading.
    out["20251202-registered_users-1.csv"] = (
        "user_id,device_id,mac_address,registration_timestamp\n"
        f"{USER_A},{DEV_B},AA:BB:CC:00:00:09,{T0}\n"
        f"103,9003,aa:bb:cc:00:00:03,{T0}\n"
    )
    out["20251202-c0_user_info.json"] = "\n".join([
        env(str(USER_A), "user_info", 0, 2, T0 + 86400, profile(USER_A, "update", T0 + 86400.0, "Second")),
        env(str(USER_B), "user_info", 0, 3, T0 - 86400, profile(USER_B, "delete", T0 - 86400.0, None)),
    ]) + "\n"
    out["20251202-c0_bpm.json"] = env(str(DEV_A), "bpm", 2, 5, T0 + 900,
                                      {"device_id": DEV_A, "time": T0 + 900, "heartrate": 105.0}) + "\n"
    # Files that belong to no feed.
    out["20251202-c0_bpm.json.tmp"] = "junk\n"
    out["notes.txt"] = "not a feed\n"
    out["20251203-registered_users-9.csv"] = ""
    return out


def write_all(folder: str, names=None) -> None:
    content = files()
    for name in content if names is None else names:
        _write(os.path.join(folder, name), content[name])
