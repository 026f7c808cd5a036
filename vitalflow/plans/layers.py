"""The cleaned (silver) and report (gold) layers as lazy DataFrames over raw frames.

``Layers`` takes the three raw feeds (as bronze tables or as snapshot tables;
only their data columns are used) and exposes every derived table as a
property.  Frames are lazy, so Catalyst sees each report as one plan and prunes and
pushes filters down to the raw scans.  The few small frames that a plan reads
several times (users, workout events, completed workouts) are staged once in
the checkpoint folder instead of being recomputed from the raw scans.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from vitalflow.operators import changes, clean, reports, sessions
from vitalflow.operators.intervals import DEFAULT_BUCKET_SECONDS, DEFAULT_MAX_BUCKETS
from vitalflow.sources.staging import stage


@dataclass
class Layers:
    registrations: DataFrame
    gym_logins: DataFrame
    envelopes: DataFrame
    as_of: object = None
    dedup_events: bool = False
    valid_only: bool = False
    normalize_mac: bool = False
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS
    max_buckets: int = DEFAULT_MAX_BUCKETS
    _cache: dict = field(default_factory=dict, repr=False)

    stage_reused: bool = True

    def _memo(self, name, build, reused: bool = False):
        if name not in self._cache:
            df = build()
            self._cache[name] = stage(df) if reused and self.stage_reused else df
        return self._cache[name]

    # -- silver
    @property
    def users(self) -> DataFrame:
        """One cleaned registration per user."""
        return self._memo("users", lambda: changes.one_registration_per_user(
            clean.clean_registrations(self.registrations)), reused=True)

    @property
    def gym_logs(self) -> DataFrame:
        return self._memo("gym_logs", lambda: clean.gym_visits(self.gym_logins))

    @property
    def profile_changes(self) -> DataFrame:
        return self._memo("profile_changes", lambda: clean.profile_changes(self.envelopes))

    @property
    def user_profile(self) -> DataFrame:
        return self._memo("user_profile", lambda: changes.apply_changes(self.profile_changes))

    @property
    def user_ages(self) -> DataFrame:
        return clean.with_age_group(self.user_profile, as_of=self.as_of)

    @property
    def user_bins(self) -> DataFrame:
        return self._memo("user_bins", lambda: clean.user_bins(self.user_profile, as_of=self.as_of))

    @property
    def workouts(self) -> DataFrame:
        def build():
            w = clean.workout_events(self.envelopes)
            return sessions.distinct_events(w) if self.dedup_events else w
        return self._memo("workouts", build, reused=True)

    @property
    def completed_workouts(self) -> DataFrame:
        return self._memo("completed_workouts", lambda: sessions.pair_sessions(self.workouts), reused=True)

    @property
    def heart_rate(self) -> DataFrame:
        return self._memo("heart_rate", lambda: clean.heart_rate(self.envelopes))

    @property
    def readings(self) -> DataFrame:
        """Positive (optionally only valid) readings."""
        return self._memo("readings", lambda: clean.positive_readings(self.envelopes, valid_only=self.valid_only))

    @property
    def workout_bpm(self) -> DataFrame:
        return self._memo("workout_bpm", lambda: sessions.workout_readings(
            self.readings, self.users, self.completed_workouts,
            bucket_seconds=self.bucket_seconds, max_buckets=self.max_buckets))

    # -- gold
    @property
    def workout_bpm_summary(self) -> DataFrame:
        return reports.workout_bpm_summary(self.workout_bpm, self.completed_workouts, self.user_bins)

    def gym_matches(self) -> DataFrame:
        return sessions.workouts_in_visits(
            self.gym_logs, self.completed_workouts, self.users, normalize_mac=self.normalize_mac,
            bucket_seconds=self.bucket_seconds, max_buckets=self.max_buckets)

    def gym_summary(self, scale: int = 0, ordered: bool = True) -> DataFrame:
        return reports.gym_report(self.gym_matches(), scale=scale, ordered=ordered)
