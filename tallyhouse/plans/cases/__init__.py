"""Daily reports of cases and tests per health area."""
