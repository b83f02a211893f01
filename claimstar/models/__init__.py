"""Statistical models of denials, cost, volume and billing behaviour, fitted with Spark."""
