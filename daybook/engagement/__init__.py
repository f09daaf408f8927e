"""Engagement analytics: active-user rates, cohorts, segments, streaks and spikes."""
