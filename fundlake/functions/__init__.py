"""Column expressions and small numeric routines that run on executors."""
