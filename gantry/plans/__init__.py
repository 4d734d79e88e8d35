"""Query plans: the hierarchy, the site map, the milestone report and the task analytics."""
