"""Generic distributed operators. None contains football-specific logic or assumes evenly distributed keys."""
