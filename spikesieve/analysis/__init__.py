"""Reports for test and process engineers, built on readings, flags and facts."""
