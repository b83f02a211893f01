"""Member, provider and claim analytics over the source's full effective-dated history."""
