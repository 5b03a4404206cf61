from rooftop_analytics.cli import main

raise SystemExit(main())
