from reelspark.cli import main

raise SystemExit(main())
