"""Statistical models of denials, appeals, payment speed, providers and cash."""
