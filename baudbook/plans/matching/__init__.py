"""Entity resolution for boards, cities and people."""
