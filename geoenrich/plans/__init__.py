"""End-to-end plans: the daily hotel weather job, its variants and incremental maintenance."""
