"""Idempotent writers that let an interrupted job rerun without duplicating output."""
