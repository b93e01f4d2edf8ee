from claimlake.cli import main

raise SystemExit(main())
