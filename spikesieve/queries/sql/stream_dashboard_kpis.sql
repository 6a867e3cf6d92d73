$dashboard_refresh
