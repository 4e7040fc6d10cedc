"""Statistical models: retention, dropout risk, automatic coding and subject clustering."""
